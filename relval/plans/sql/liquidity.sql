-- uses: loaded_prices, start_of_year
WITH averages AS (
    SELECT year, ticker, avg(unadjusted_close) AS avg_price, avg(volume) AS avg_volume
    FROM loaded_prices WHERE year(date) = year GROUP BY ALL
), caps AS (
    SELECT DISTINCT year, ticker, marketcap
    FROM daily_snapshot JOIN start_of_year AS s ON date = s.start_of_year WHERE isfinite(marketcap)
)
SELECT year AS universeyear, ticker, marketcap, avg_price, avg_volume FROM averages LEFT JOIN caps USING (year, ticker)
