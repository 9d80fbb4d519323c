-- uses: book_positions, current_prices
WITH calendar AS (
    SELECT date, lag(date) OVER (ORDER BY date) AS day_before FROM (SELECT DISTINCT date FROM spreads)
), closes AS (
    SELECT ticker, date, close FROM current_prices WHERE close IS NOT NULL
), carried AS (
    SELECT c.date, p.ticker, net_position AS was, net_position * (later.close / earlier.close - 1) AS profit
    FROM calendar AS c
    JOIN book_positions AS p ON p.date = day_before
    ASOF LEFT JOIN closes AS earlier ON earlier.ticker = p.ticker AND earlier.date <= day_before
    ASOF LEFT JOIN closes AS later ON later.ticker = p.ticker AND later.date <= c.date
)
SELECT date, ticker, coalesce(pairs, 0) AS pairs, coalesce(net_position, 0) AS net_position,
       coalesce(net_position, 0) - coalesce(was, 0) AS trade, coalesce(profit, 0) AS profit
FROM book_positions FULL JOIN carried USING (date, ticker)
