-- uses: yearly_scores
WITH sides AS (
    SELECT unnest([stock1, stock2]) AS ticker, unnest([stock2, stock1]) AS partner, combo_score, issameindustry
    FROM yearly_scores WHERE lsr_sum IS NOT NULL AND ed_sum IS NOT NULL
), best AS (
    SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY combo_score, partner) AS place,
           partner, combo_score, issameindustry
    FROM sides QUALIFY place <= 5
)
SELECT *, EXISTS (FROM best AS back WHERE back.ticker = best.partner AND back.partner = best.ticker) AS mutual FROM best
