-- uses: book_positions, clean_returns
WITH scenarios AS (
    SELECT date, scenario
    FROM (SELECT DISTINCT date FROM book_positions)
    JOIN (SELECT DISTINCT date AS scenario FROM stock_returns) ON scenario <= date
    QUALIFY count(*) OVER (PARTITION BY date) >= 250
        AND row_number() OVER (PARTITION BY date ORDER BY scenario DESC) <= 250
), losses AS (
    SELECT p.date, p.ticker, net_position, scenario, daily_returns, -net_position * coalesce(daily_returns, 0) AS loss
    FROM book_positions AS p
    JOIN scenarios USING (date)
    LEFT JOIN clean_returns AS r ON r.ticker = p.ticker AND r.date = scenario
), tails AS (
    SELECT date, scenario, sum(loss) AS book_loss FROM losses GROUP BY date, scenario
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY book_loss DESC, scenario DESC) <= 13
)
SELECT date, ticker, net_position, count(daily_returns) AS covered,
       avg(loss) FILTER (book_loss IS NOT NULL) AS contribution,
       min(book_loss) AS value_at_risk, avg(book_loss) AS expected_shortfall
FROM losses LEFT JOIN tails USING (date, scenario) GROUP BY ALL
