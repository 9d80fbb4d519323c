-- uses: standardized_returns, classified_tickers
WITH members AS (SELECT * FROM classified_tickers SEMI JOIN standardized_returns USING (ticker))
SELECT a.ticker AS stock1, b.ticker AS stock2,
       a.sector AS sector1, a.industry AS industry1, b.sector AS sector2, b.industry AS industry2
FROM members AS a JOIN members AS b ON a.ticker < b.ticker
