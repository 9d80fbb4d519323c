-- uses: pairs_universe, loaded_prices
WITH first_legs AS MATERIALIZED (
    SELECT year, date, stock1, stock2, close
    FROM pairs_universe JOIN loaded_prices ON year = universeyear AND ticker = stock1
)
SELECT a.year, a.date, stock1, stock2, a.close AS close1, b.close AS close2,
       a.close / b.close AS ratiospread, ln(a.close) - ln(b.close) AS spreadclose
FROM first_legs AS a JOIN loaded_prices AS b ON b.year = a.year AND b.ticker = stock2 AND b.date = a.date
