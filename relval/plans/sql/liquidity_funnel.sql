-- uses: loads = every_year, liquidity, constants = standard_constants
SELECT universeyear AS year, count(*) AS priced,
       count(*) FILTER (marketcap IS NULL) AS no_marketcap,
       count(*) FILTER (marketcap <= min_marketcap) AS too_small,
       count(*) FILTER (marketcap > min_marketcap AND coalesce(avg_price, 0) <= min_price) AS too_cheap,
       count(*) FILTER (marketcap > min_marketcap AND avg_price > min_price
                        AND coalesce(avg_volume, 0) <= min_volume) AS too_thin,
       count(*) FILTER (marketcap > min_marketcap AND avg_price > min_price AND avg_volume > min_volume) AS liquid
FROM liquidity, constants GROUP BY ALL
