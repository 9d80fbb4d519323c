-- uses: monthly_features
WITH cases AS (
    SELECT unnest(['lsr', 'ed']) AS feature, a.startofmonth, round(unnest([a.lsr, a.ed]), 9) AS x, round(b.lsr, 9) AS y
    FROM monthly_features AS a JOIN monthly_features AS b USING (stock1, stock2)
    WHERE b.startofmonth = a.startofmonth + INTERVAL 1 MONTH
), ranked AS (
    SELECT feature, startofmonth,
           (rank() OVER by_x + count(*) OVER by_x) / 2 AS rank_x, (rank() OVER by_y + count(*) OVER by_y) / 2 AS rank_y
    FROM cases WHERE x IS NOT NULL AND y IS NOT NULL
    WINDOW by_x AS (PARTITION BY feature, startofmonth ORDER BY x),
           by_y AS (PARTITION BY feature, startofmonth ORDER BY y)
)
SELECT feature, startofmonth, count(*) AS pairs,
       if(min(rank_x) < max(rank_x) AND min(rank_y) < max(rank_y), corr(rank_x, rank_y), NULL) AS rank_correlation
FROM ranked GROUP BY ALL
