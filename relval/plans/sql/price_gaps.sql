WITH present AS (SELECT DISTINCT ticker, date, dense_rank() OVER (ORDER BY date) AS trading_day FROM daily_prices)
SELECT ticker, lag(date) OVER own AS last_seen, date AS next_seen,
       trading_day - lag(trading_day) OVER own - 1 AS missing_days
FROM present WINDOW own AS (PARTITION BY ticker ORDER BY date) QUALIFY missing_days > 0
