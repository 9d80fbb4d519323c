-- The settings of both flows.
SELECT 1000 AS min_marketcap, 5 AS min_price, 300000 AS min_volume, 20 AS "window", 100 AS buckets,
       3 AS lookback_years, 500 AS min_history
