-- uses: book_positions, current_prices, funds = standard_fund
WITH RECURSIVE calendar AS (
    SELECT date, row_number() OVER (ORDER BY date) AS day FROM (SELECT DISTINCT date FROM spreads)
), days AS MATERIALIZED (
    SELECT day, slots.date, slots.ticker, coalesce(net_position, 0) AS target,
           coalesce(pairs, lag(pairs) OVER history) IS NOT NULL AS in_ledger,
           coalesce(lag(net_position) OVER history, 0) AS last_target,
           coalesce(priced.close / lag(priced.close) OVER history, 1) AS growth,
           if(bar.volume > 0 AND bar.unadjusted_close > 0, bar.volume * bar.unadjusted_close, 0) AS traded_value
    FROM (FROM calendar, (SELECT DISTINCT ticker FROM book_positions)) AS slots
    LEFT JOIN book_positions AS held ON held.ticker = slots.ticker AND held.date = slots.date
    LEFT JOIN current_prices AS bar ON bar.ticker = slots.ticker AND bar.date = slots.date
    ASOF LEFT JOIN (FROM current_prices WHERE close IS NOT NULL) AS priced
        ON priced.ticker = slots.ticker AND priced.date <= slots.date
    WINDOW history AS (PARTITION BY slots.ticker ORDER BY day)
), traded AS (
    SELECT capital, participation, ticker, day AS next_day, 0::DOUBLE AS was, 0::DOUBLE AS position
    FROM funds, days WHERE day = 1
    UNION ALL
    SELECT capital, participation, ticker, day + 1, position,
           if(abs(wanted) <= room + 1e-12, target, position * growth + sign(wanted) * room)
    FROM (
        SELECT traded.*, day, target, growth, target - position * growth AS wanted,
               participation * traded_value / capital AS room
        FROM traded JOIN days ON days.ticker = traded.ticker AND day = next_day
    )
)
SELECT capital, participation, date, days.ticker, target, position - was * growth AS fill, position,
       was * (growth - 1) AS profit, last_target * (growth - 1) AS target_profit
FROM traded JOIN days ON days.ticker = traded.ticker AND day = next_day - 1
WHERE in_ledger OR was != 0
