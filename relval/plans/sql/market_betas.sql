-- uses: clean_returns
WITH market AS (
    SELECT r.date, sum(marketcap * daily_returns) / sum(marketcap) AS x
    FROM clean_returns AS r
    ASOF JOIN (SELECT DISTINCT ticker, date, marketcap FROM daily_snapshot
               WHERE isfinite(marketcap) AND marketcap > 0) AS s
        ON r.ticker = s.ticker AND r.date > s.date
    WHERE r.date - s.date <= 7 AND daily_returns IS NOT NULL GROUP BY ALL
)
SELECT year(date) AS year, ticker, count(*) AS observations,
       if(min(x) < max(x), regr_intercept(daily_returns, x), NULL) AS alpha,
       if(min(x) < max(x), regr_slope(daily_returns, x), NULL) AS beta,
       if(min(x) < max(x) AND min(daily_returns) < max(daily_returns), corr(daily_returns, x) ** 2, NULL) AS r_squared
FROM clean_returns JOIN market USING (date) WHERE daily_returns IS NOT NULL GROUP BY ALL HAVING observations >= 60
