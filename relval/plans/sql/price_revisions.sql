-- uses: clean_deliveries
WITH steps AS (
    SELECT *, row_number() OVER bar AS version, lag(close) OVER bar AS previous
    FROM clean_deliveries WINDOW bar AS (PARTITION BY ticker, date ORDER BY received_at)
)
SELECT ticker, date, count(*) AS versions, min(received_at) AS first_received, max(received_at) AS last_received,
       first(close ORDER BY version) AS first_close, last(close ORDER BY version) AS last_close,
       count(*) FILTER (version > 1 AND close IS DISTINCT FROM previous) AS close_changes,
       max(abs(close - previous)) AS largest_step
FROM steps GROUP BY ticker, date HAVING versions > 1
