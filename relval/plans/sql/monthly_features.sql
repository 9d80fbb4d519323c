-- uses: spreads, lsr_feature, ed_feature
SELECT *
FROM (SELECT date_trunc('month', date)::DATE AS startofmonth, stock1, stock2, count(*) AS bars
      FROM spreads GROUP BY ALL)
JOIN lsr_feature USING (startofmonth, stock1, stock2)
JOIN ed_feature USING (startofmonth, stock1, stock2)
