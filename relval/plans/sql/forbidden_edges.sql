-- uses: pairwise_covariance, classified_tickers
SELECT stock1, stock2, (a.sector != b.sector OR a.industry != b.industry) IS TRUE AS cross_group,
       covariance IS NULL AS missing_covariance
FROM pairwise_covariance
LEFT JOIN classified_tickers AS a ON a.ticker = stock1
LEFT JOIN classified_tickers AS b ON b.ticker = stock2
WHERE stock1 != stock2 AND (cross_group OR missing_covariance)
