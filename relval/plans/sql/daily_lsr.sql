-- uses: spreads
WITH lagged AS (
    SELECT *, lag({'date': date, 'zscore': zscore, 'ratio': ratiospread})
                  OVER (PARTITION BY stock1, stock2 ORDER BY date) AS preceding_row
    FROM spreads JOIN loads ON year = year(date)
), steps AS (
    SELECT *, if(year(preceding_row.date) = year OR continues AND preceding_row.date = make_date(year - 1, 12, 31),
                 preceding_row, NULL) AS previous
    FROM lagged
), terms AS (
    SELECT date, stock1, stock2, -previous.zscore AS holding,
           coalesce(ln(ratiospread) - ln(previous.ratio), 0) AS spread_return, holding * spread_return AS lsr
    FROM steps
)
SELECT *, sum(lsr) OVER (PARTITION BY year(date), stock1, stock2 ORDER BY date) AS running_lsr FROM terms
