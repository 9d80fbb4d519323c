-- uses: loads = four_years_in_order, deliveries = merged_prices, yearly_scores
SELECT * FROM yearly_scores
