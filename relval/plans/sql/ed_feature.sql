-- uses: spreads
WITH gaps AS (
    SELECT date_trunc('month', date)::DATE AS startofmonth, stock1, stock2,
           close1 / first_value(close1) OVER pair_month - close2 / first_value(close2) OVER pair_month AS gap
    FROM spreads
    WINDOW pair_month AS (PARTITION BY stock1, stock2, date_trunc('month', date) ORDER BY date)
)
SELECT startofmonth, stock1, stock2, sum(gap * gap) AS ed FROM gaps GROUP BY ALL
