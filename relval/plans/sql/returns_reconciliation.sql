-- uses: current_prices, clean_returns
WITH implied AS (
    SELECT ticker, date, close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS price_return
    FROM current_prices
)
SELECT ticker, date, price_return, daily_returns AS reported_return,
       CASE WHEN abs(price_return - daily_returns) > 0.001 THEN 'differs'
            WHEN price_return IS NOT NULL AND daily_returns IS NULL THEN 'no_reported_return'
            WHEN price_return IS NULL AND daily_returns IS NOT NULL THEN 'no_price_return' END AS issue
FROM implied FULL JOIN clean_returns USING (ticker, date) WHERE issue IS NOT NULL
