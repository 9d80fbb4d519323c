-- uses: spreads
WITH points AS (
    SELECT date, stock1, stock2, ln(close1) AS y, ln(close2) AS x,
           row_number() OVER (PARTITION BY stock1, stock2 ORDER BY date) AS n
    FROM spreads WHERE spreadclose IS NOT NULL
), weighted AS (
    SELECT today.*, pow(0.97, today.n - past.n) AS w, past.x - today.x AS dx, past.y - today.y AS dy
    FROM points AS today JOIN points AS past USING (stock1, stock2) WHERE today.n >= 20 AND past.n <= today.n
), moments AS (
    SELECT date, stock1, stock2, x, y, sum(w * dx) / sum(w) AS mx, sum(w * dy) / sum(w) AS my,
           sum(w * dx * dx) / sum(w) - mx * mx AS variance,
           if(variance >= 1e-10, (sum(w * dx * dy) / sum(w) - mx * my) / variance, NULL) AS slope
    FROM weighted GROUP BY date, stock1, stock2, x, y
)
SELECT date, stock1, stock2, y + my - slope * (x + mx) AS intercept, slope AS hedge_ratio FROM moments
