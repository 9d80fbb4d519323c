-- uses: pairs_universe
WITH month_ends AS (
    SELECT ticker, date_trunc('month', date)::DATE AS startofmonth,
           [if(isfinite(value) AND value > 0, value, NULL) FOR value IN [marketcap, pb, pe, ps]] AS v
    FROM daily_snapshot WHERE year(date) = 2021
    QUALIFY row_number() OVER (PARTITION BY ticker, month(date) ORDER BY date DESC) = 1
)
SELECT a.startofmonth, stock1, stock2, ln(a.v[1] / b.v[1]) AS size_gap, ln(a.v[2] / b.v[2]) AS pb_gap,
       ln(a.v[3] / b.v[3]) AS pe_gap, ln(a.v[4] / b.v[4]) AS ps_gap
FROM pairs_universe
JOIN month_ends AS a ON a.ticker = stock1
JOIN month_ends AS b ON b.ticker = stock2 AND b.startofmonth = a.startofmonth
