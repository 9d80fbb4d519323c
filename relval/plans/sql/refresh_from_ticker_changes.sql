-- apart: scores_after_ticker_changes, yearly_scores
SELECT *
FROM scores_after_ticker_changes
FULL JOIN (SELECT year, stock1, stock2, combo_score AS previous_combo_score, issameindustry AS previous_issameindustry
           FROM yearly_scores)
USING (year, stock1, stock2)
