-- uses: pairs_universe, clean_returns
WITH shared AS (
    SELECT a.date, stock1, stock2, a.daily_returns AS x, b.daily_returns AS y
    FROM pairs_universe
    JOIN clean_returns AS a ON a.ticker = stock1
    JOIN clean_returns AS b ON b.ticker = stock2 AND b.date = a.date
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT date, stock1, stock2,
       if(min(x) OVER recent < max(x) OVER recent AND min(y) OVER recent < max(y) OVER recent,
          corr(x, y) OVER recent, NULL) AS correlation
FROM shared WINDOW recent AS (PARTITION BY stock1, stock2 ORDER BY date ROWS 59 PRECEDING)
QUALIFY count(*) OVER recent = 60 AND year(date) = 2021
