-- uses: liquidity, constants = standard_constants
SELECT liquidity.* FROM liquidity, constants
WHERE marketcap > min_marketcap AND avg_price > min_price AND avg_volume > min_volume
