-- uses: ticker_master
WITH delivered AS (
    SELECT 'daily_prices' AS source, ticker, date, t::VARCHAR AS whole, close AS value, close <= 0 AS too_low
    FROM daily_prices AS t
    UNION ALL SELECT 'daily_snapshot', ticker, date, t::VARCHAR, marketcap, marketcap <= 0 FROM daily_snapshot AS t
    UNION ALL SELECT 'stock_returns', ticker, date, t::VARCHAR, daily_returns, daily_returns < -1
    FROM stock_returns AS t
)
SELECT source, year(date) AS year, count(*) AS total_rows,
       count(*) - count(DISTINCT whole) AS repeated_rows,
       count(DISTINCT whole) - count(DISTINCT (ticker, date)) AS superseded_rows,
       count(*) FILTER (ticker NOT IN (SELECT ticker FROM ticker_master)) AS unknown_ticker_rows,
       count(*) FILTER (value IS NULL) AS null_rows,
       count(*) FILTER (NOT isfinite(value) OR too_low) AS invalid_rows
FROM delivered GROUP BY source, year(date)
