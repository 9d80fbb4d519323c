-- uses: yearly_scores, pairs_universe, ticker_master
SELECT industry, row_number() OVER (PARTITION BY industry ORDER BY combo_score, stock1, stock2) AS place,
       stock1, stock2, lsr_sum, ed_sum, combo_score
FROM yearly_scores JOIN pairs_universe AS p USING (stock1, stock2) JOIN ticker_master ON ticker = stock1
WHERE lsr_sum IS NOT NULL AND ed_sum IS NOT NULL AND p.issameindustry = 1 AND p.isdelisted = 0
QUALIFY place <= 10
