-- uses: ticker_master = merged_ticker_master, yearly_scores
SELECT * FROM yearly_scores
