-- The z-score in force for each held pair and date: the known one of the year's last signal that was on time.
-- uses: book_pairs, clean_deliveries
WITH arrivals AS (
    SELECT ticker, date, min(received_at) AS arrived FROM clean_deliveries GROUP BY ALL
), bars AS MATERIALIZED (
    SELECT year, p.date, stock1, stock2, greatest(a.arrived, b.arrived) AS complete_at,
           (p.date + INTERVAL 36 HOUR) AT TIME ZONE 'UTC' AS cutoff
    FROM pair_closes AS p
    JOIN arrivals AS a ON a.ticker = stock1 AND a.date = p.date
    JOIN arrivals AS b ON b.ticker = stock2 AND b.date = p.date
), timely AS (
    SELECT year, date, stock1, stock2, max(if(complete_at < cutoff, date, NULL)) OVER so_far AS signal_date,
           max(if(complete_at < cutoff, cutoff, NULL)) OVER so_far AS read_at
    FROM bars WHERE year(date) = year
    WINDOW so_far AS (PARTITION BY year, stock1, stock2 ORDER BY date)
), held AS MATERIALIZED (
    SELECT timely.* FROM timely JOIN book_pairs USING (stock1, stock2) WHERE date_trunc('month', date) = month
), windows AS MATERIALIZED (
    SELECT held.date, stock1, stock2, signal_date, read_at,
           unnest(max(bars.date, (SELECT "window" FROM constants))) AS bar
    FROM held JOIN bars USING (year, stock1, stock2)
    WHERE bars.date <= signal_date AND complete_at < read_at
    GROUP BY held.date, stock1, stock2, signal_date, read_at
), versions AS MATERIALIZED (
    SELECT ticker, date, close, received_at,
           lead(received_at, 1, 'infinity') OVER (PARTITION BY ticker, date ORDER BY received_at) AS replaced_at
    FROM clean_deliveries WHERE ticker IN (SELECT ticker FROM liquid_universe)
), known AS (
    SELECT windows.*, ln(a.close) - ln(b.close) AS spread
    FROM windows
    LEFT JOIN versions AS a
        ON a.ticker = stock1 AND a.date = bar AND a.received_at < read_at AND read_at <= a.replaced_at
    LEFT JOIN versions AS b
        ON b.ticker = stock2 AND b.date = bar AND b.received_at < read_at AND read_at <= b.replaced_at
)
SELECT date, stock1, stock2,
       (max(spread) FILTER (bar = signal_date) - avg(spread))
           / if(stddev_samp(spread) >= 1e-12, stddev_samp(spread), NULL) AS zscore
FROM known GROUP BY date, stock1, stock2
