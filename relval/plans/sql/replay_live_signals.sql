-- uses: spreads, clean_deliveries
WITH cutoffs AS (
    SELECT DISTINCT date AS day, (date + INTERVAL 36 HOUR) AT TIME ZONE 'UTC' AS cutoff FROM spreads
), known_bars AS MATERIALIZED (
    SELECT day, ticker, date, ln(close) AS log
    FROM cutoffs
    JOIN clean_deliveries ON received_at < cutoff AND date BETWEEN make_date(year(day) - 1, 12, 1) AND day
    WHERE ticker IN (SELECT ticker FROM liquid_universe)
    QUALIFY received_at = max(received_at) OVER (PARTITION BY day, ticker, date)
), windows AS MATERIALIZED (
    SELECT day, a.ticker AS stock1, b.ticker AS stock2, unnest(max(date, (SELECT "window" FROM constants))) AS date
    FROM known_bars AS a JOIN known_bars AS b USING (day, date)
    WHERE a.ticker < b.ticker GROUP BY day, a.ticker, b.ticker HAVING max(date) = day
), known AS (
    SELECT w.day AS date, stock1, stock2, max(a.log - b.log) FILTER (w.date = w.day) AS known_spreadclose,
           avg(a.log - b.log) AS mean, stddev_samp(a.log - b.log) AS deviation
    FROM windows AS w
    LEFT JOIN known_bars AS a ON a.day = w.day AND a.date = w.date AND a.ticker = stock1
    LEFT JOIN known_bars AS b ON b.day = w.day AND b.date = w.date AND b.ticker = stock2
    GROUP BY ALL
)
SELECT date, stock1, stock2, known.date IS NOT NULL AS on_time, known_spreadclose,
       if(deviation >= 1e-12, (known_spreadclose - mean) / deviation, NULL) AS known_zscore, zscore
FROM spreads LEFT JOIN known USING (date, stock1, stock2)
