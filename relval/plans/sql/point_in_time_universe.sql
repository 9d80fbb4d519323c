-- uses: current_prices, constants = standard_constants
WITH caps AS (
    SELECT last_day(date) + 1 AS startofmonth, ticker, arg_max(marketcap, date) AS marketcap
    FROM daily_snapshot WHERE isfinite(marketcap) GROUP BY ALL
)
SELECT startofmonth, ticker, marketcap, avg(unadjusted_close) AS avg_price, avg(volume) AS avg_volume
FROM caps JOIN current_prices USING (ticker)
WHERE date >= startofmonth - INTERVAL 12 MONTH AND date < startofmonth
  AND marketcap > (SELECT min_marketcap FROM constants)
GROUP BY ALL HAVING avg_price > (SELECT min_price FROM constants) AND avg_volume > (SELECT min_volume FROM constants)
