-- uses: standardized_returns
WITH retained AS (SELECT DISTINCT ticker FROM standardized_returns), shared AS (
    SELECT a.ticker AS stock1, b.ticker AS stock2, count(*) AS dates, covar_samp(a.z, b.z) AS covariance
    FROM standardized_returns AS a JOIN standardized_returns AS b ON a.date = b.date AND a.ticker <= b.ticker
    WHERE a.z IS NOT NULL AND b.z IS NOT NULL GROUP BY ALL
)
SELECT stock1, stock2, coalesce(dates, 0) AS shared_dates, covariance
FROM (SELECT a.ticker AS stock1, b.ticker AS stock2 FROM retained AS a JOIN retained AS b ON a.ticker <= b.ticker)
LEFT JOIN shared USING (stock1, stock2)
