-- uses: loads = two_years_apart, yearly_scores, daily_lsr
WITH chosen AS (
    SELECT stock1, stock2, true AS selected FROM yearly_scores WHERE year = 2020
    QUALIFY row_number() OVER (ORDER BY combo_score, stock1, stock2) <= (count(*) OVER () + 9) // 10
), daily AS (
    SELECT date, count(lsr) FILTER (selected) AS active_pairs,
           coalesce(avg(lsr) FILTER (selected), 0) AS selected_lsr, coalesce(avg(lsr), 0) AS all_lsr
    FROM daily_lsr LEFT JOIN chosen USING (stock1, stock2) WHERE year(date) = 2021 GROUP BY date
)
SELECT *, greatest(max(cumulative_lsr) OVER (ORDER BY date), 0) - cumulative_lsr AS drawdown
FROM (SELECT *, sum(selected_lsr) OVER (ORDER BY date) AS cumulative_lsr FROM daily)
