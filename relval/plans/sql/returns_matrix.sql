-- uses: standardized_returns
WITH cells AS (
    SELECT date, unnest((SELECT list(DISTINCT ticker) FROM standardized_returns)) AS ticker
    FROM (SELECT DISTINCT date FROM standardized_returns)
)
SELECT date, list(daily_returns ORDER BY ticker) AS ticker_returns, count(daily_returns) AS observed
FROM cells LEFT JOIN standardized_returns USING (date, ticker) GROUP BY date
