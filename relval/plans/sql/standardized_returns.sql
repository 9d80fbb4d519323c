-- uses: clean_returns, constants = standard_constants
SELECT *, if(min(daily_returns) OVER own < max(daily_returns) OVER own,
             (daily_returns - avg(daily_returns) OVER own) / stddev_samp(daily_returns) OVER own, NULL) AS z
FROM clean_returns WHERE date >= (SELECT make_date(2022 - lookback_years, 1, 1) FROM constants)
WINDOW own AS (PARTITION BY ticker)
QUALIFY count(*) OVER own >= (SELECT min_history FROM constants)
