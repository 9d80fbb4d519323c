-- uses: current_prices, daily_lsr
WITH strays AS (
    SELECT ticker, ln(close / sqrt(high * low)) AS from_own,
           ln(close / lead(sqrt(high * low)) OVER (PARTITION BY ticker ORDER BY date)) AS from_next
    FROM current_prices WHERE year(date) = 2021 AND close > 0 AND low > 0 AND high >= low
), costs AS (
    SELECT ticker, sqrt(greatest(avg(from_own * from_next), 0)) AS half_spread
    FROM strays WHERE from_next IS NOT NULL GROUP BY ticker
), trades AS (
    SELECT *, abs(coalesce(holding, 0)
                  - coalesce(lag(holding) OVER (PARTITION BY stock1, stock2 ORDER BY date), 0)) AS traded
    FROM daily_lsr
)
SELECT stock1, stock2, lsr_sum, turnover, turnover * (a.half_spread + b.half_spread) AS cost, lsr_sum - cost AS net_lsr
FROM (SELECT stock1, stock2, sum(lsr) AS lsr_sum, sum(traded) AS turnover FROM trades GROUP BY ALL)
LEFT JOIN costs AS a ON a.ticker = stock1
LEFT JOIN costs AS b ON b.ticker = stock2
