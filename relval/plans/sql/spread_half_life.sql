-- uses: spreads
WITH steps AS (
    SELECT *, lag(spreadclose) OVER (PARTITION BY stock1, stock2 ORDER BY date) AS earlier FROM spreads
), fitted AS (
    SELECT stock1, stock2, count(*) AS observations,
           if(var_samp(earlier) >= 1e-12, regr_slope(spreadclose, earlier), NULL) AS phi
    FROM steps WHERE spreadclose IS NOT NULL AND earlier IS NOT NULL GROUP BY ALL HAVING observations >= 60
)
SELECT *, if(phi > 0 AND phi < 0.999, ln(0.5) / ln(phi), NULL) AS half_life FROM fitted
