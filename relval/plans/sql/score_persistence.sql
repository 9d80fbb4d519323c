-- uses: backfilled_scores
WITH deciles AS (
    SELECT *, 1 + 10 * (row_number() OVER (PARTITION BY year ORDER BY combo_score, stock1, stock2) - 1)
                  // count(*) OVER (PARTITION BY year) AS decile
    FROM backfilled_scores
)
SELECT a.year, a.decile, coalesce(b.decile, 0) AS next_decile, count(*) AS pairs, avg(b.lsr_sum) AS mean_next_lsr
FROM deciles AS a LEFT JOIN deciles AS b ON b.year = a.year + 1 AND b.stock1 = a.stock1 AND b.stock2 = a.stock2
WHERE a.year < 2021 GROUP BY ALL
