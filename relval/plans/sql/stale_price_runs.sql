-- uses: current_prices
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date)
                  - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS island
    FROM current_prices
)
SELECT ticker, min(date) AS first_date, max(date) AS last_date, close, count(*) AS bars,
       count(*) FILTER (volume = 0) AS zero_volume_bars
FROM numbered WHERE close IS NOT NULL GROUP BY ticker, close, island HAVING bars >= 5
