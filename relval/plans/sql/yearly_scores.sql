-- uses: monthly_features, pairs_universe, constants = standard_constants
WITH sums AS (
    SELECT year(startofmonth) AS year, stock1, stock2, sum(lsr) AS lsr_sum, sum(ed) AS ed_sum
    FROM monthly_features GROUP BY ALL
), sorted AS (
    SELECT year, list(lsr_sum ORDER BY lsr_sum) FILTER (lsr_sum IS NOT NULL) AS lsr_values,
           list(0 - ed_sum ORDER BY ed_sum DESC) FILTER (ed_sum IS NOT NULL) AS ed_values
    FROM sums GROUP BY year
), cuts AS (
    SELECT year,
           list_distinct([lsr_values[ceil(k * len(lsr_values) / buckets)::INT] FOR k IN range(1, buckets)]) AS lsr_cuts,
           list_distinct([ed_values[ceil(k * len(ed_values) / buckets)::INT] FOR k IN range(1, buckets)]) AS ed_cuts
    FROM sorted, constants
), ranked AS (
    SELECT year, stock1, stock2,
           lsr_sum,
           row_number() OVER (PARTITION BY year ORDER BY lsr_sum DESC NULLS LAST, stock1, stock2) AS lsr_rank,
           if(lsr_sum IS NULL, NULL, 'bin_' || (1 + len([cut FOR cut IN lsr_cuts IF cut <= lsr_sum]))) AS lsr_bucket,
           ed_sum,
           row_number() OVER (PARTITION BY year ORDER BY ed_sum NULLS LAST, stock1, stock2) AS ed_rank,
           if(ed_sum IS NULL, NULL, 'bin_' || (1 + len([cut FOR cut IN ed_cuts IF cut <= -ed_sum]))) AS ed_bucket
    FROM sums JOIN cuts USING (year)
)
SELECT ranked.*, lsr_rank + ed_rank AS combo_score, issameindustry
FROM ranked JOIN (SELECT universeyear AS year, * FROM pairs_universe) USING (year, stock1, stock2)
