-- uses: spreads
WITH points AS (
    SELECT date, stock1, stock2, ln(close1) AS y, ln(close2) AS x FROM spreads WHERE spreadclose IS NOT NULL
), lines AS (
    SELECT stock1, stock2, count(*) AS observations,
           if(min(x) < max(x) AND min(y) < max(y), regr_intercept(y, x), NULL) AS intercept,
           if(min(x) < max(x) AND min(y) < max(y), regr_slope(y, x), NULL) AS hedge_ratio
    FROM points GROUP BY ALL HAVING observations >= 60
), steps AS (
    SELECT stock1, stock2, y - intercept - hedge_ratio * x AS e,
           lag(y - intercept - hedge_ratio * x) OVER (PARTITION BY stock1, stock2 ORDER BY date) AS previous
    FROM points JOIN lines USING (stock1, stock2)
), tests AS (
    SELECT stock1, stock2, slope, least(avg(e * e), avg((e - previous - slope * previous) ** 2)) AS least_error,
           slope / sqrt(sum((e - previous - slope * previous) ** 2) / (count(previous) - 1) / sum(previous ** 2)) AS t
    FROM steps
    JOIN (SELECT stock1, stock2, sum((e - previous) * previous) / sum(previous ** 2) AS slope FROM steps GROUP BY ALL)
        USING (stock1, stock2)
    GROUP BY stock1, stock2, slope
)
SELECT lines.*, if(least_error >= 1e-12, slope, NULL) AS gamma, if(least_error >= 1e-12, t, NULL) AS t_stat
FROM lines JOIN tests USING (stock1, stock2)
