-- uses: pair_closes
WITH scored AS (
    SELECT *, if(stddev_samp(spreadclose) OVER recent < 1e-12, NULL,
                 (spreadclose - avg(spreadclose) OVER recent) / stddev_samp(spreadclose) OVER recent) AS zscore
    FROM (SELECT *, unnest([5, 10, 20, 40])::BIGINT AS window_rows FROM pair_closes)
    WINDOW recent AS (PARTITION BY window_rows, stock1, stock2 ORDER BY date ROWS window_rows - 1 PRECEDING)
), daily AS (
    SELECT *, -lag(zscore) OVER own * coalesce(ln(ratiospread) - ln(lag(ratiospread) OVER own), 0) AS term
    FROM scored WHERE year(date) = year
    WINDOW own AS (PARTITION BY window_rows, stock1, stock2 ORDER BY date)
)
SELECT window_rows, stock1, stock2, count(term) AS terms, sum(term) AS lsr_sum FROM daily GROUP BY ALL
