-- uses: loads = three_years_in_order, monthly_features
WITH sums AS (
    SELECT startofmonth, stock1, stock2, count(*) OVER recent AS months,
           sum(lsr) OVER recent AS lsr_sum, sum(ed) OVER recent AS ed_sum
    FROM monthly_features
    WINDOW recent AS (PARTITION BY stock1, stock2 ORDER BY startofmonth RANGE INTERVAL 11 MONTH PRECEDING)
)
SELECT startofmonth, stock1, stock2, months,
       lsr_sum,
       row_number() OVER (PARTITION BY startofmonth ORDER BY lsr_sum DESC NULLS LAST, stock1, stock2) AS lsr_rank,
       ed_sum,
       row_number() OVER (PARTITION BY startofmonth ORDER BY ed_sum NULLS LAST, stock1, stock2) AS ed_rank,
       lsr_rank + ed_rank AS combo_score
FROM sums
