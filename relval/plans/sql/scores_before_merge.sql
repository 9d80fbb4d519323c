-- uses: loads = four_years_in_order, yearly_scores
SELECT * FROM yearly_scores
