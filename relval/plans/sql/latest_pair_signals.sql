-- uses: spreads
WITH scored AS (
    SELECT *, arg_max(zscore, date) OVER (PARTITION BY stock1, stock2) AS latest FROM spreads WHERE zscore IS NOT NULL
)
SELECT stock1, stock2, max(date) AS date, arg_max(ratiospread, date) AS ratiospread, max(latest) AS zscore,
       (SELECT max(date) FROM spreads) - max(date) AS days_old, count(*) AS observed_days,
       count(*) FILTER (abs(scored.zscore) > abs(latest) + 1e-9) AS wider_days
FROM scored GROUP BY stock1, stock2
