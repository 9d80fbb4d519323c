-- uses: pairwise_covariance
WITH cells AS (
    SELECT stock1 AS ticker, stock2 AS partner, covariance FROM pairwise_covariance
    UNION ALL
    SELECT stock2, stock1, covariance FROM pairwise_covariance WHERE stock1 != stock2
)
SELECT ticker, row_number() OVER (ORDER BY ticker) AS row_index,
       list(coalesce(covariance, 0) ORDER BY partner) AS entries, count(*) - count(covariance) AS repaired
FROM cells GROUP BY ticker
