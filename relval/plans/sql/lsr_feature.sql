-- uses: daily_lsr
SELECT date_trunc('month', date)::DATE AS startofmonth, stock1, stock2, sum(lsr) AS lsr FROM daily_lsr GROUP BY ALL
