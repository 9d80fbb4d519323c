-- uses: pair_closes, constants = standard_constants
WITH windowed AS (
    SELECT *, avg(spreadclose) OVER recent AS sma20, stddev_samp(spreadclose) OVER recent AS deviation
    FROM pair_closes
    WINDOW recent AS (PARTITION BY year, stock1, stock2 ORDER BY date
                      ROWS (SELECT "window" - 1 FROM constants) PRECEDING)
)
SELECT * EXCLUDE (year, deviation),
       if(deviation < 1e-12, 0, deviation) AS sd20,
       if(deviation < 1e-12, NULL, (spreadclose - sma20) / deviation) AS zscore
FROM windowed WHERE year(date) = year
