-- uses: pair_book_backtest
WITH bars AS (
    SELECT *, date_trunc('month', date) AS month, sqrt(high * low) AS mid
    FROM current_prices WHERE close > 0 AND low > 0 AND high >= low
), strays AS (
    SELECT ticker, month, ln(close / mid) AS from_own,
           ln(close / lead(mid) OVER (PARTITION BY ticker, month ORDER BY date)) AS from_next
    FROM bars
), costs AS (
    SELECT ticker, month, sqrt(greatest(avg(from_own * from_next), 0)) AS half_spread
    FROM strays WHERE from_next IS NOT NULL GROUP BY ticker, month
), days AS (
    SELECT date, count(*) FILTER (pairs > 0) AS tickers, sum(abs(net_position)) AS gross_position,
           sum(abs(trade)) AS turnover, coalesce(sum(abs(trade)) FILTER (half_spread IS NULL), 0) AS uncosted,
           sum(profit) AS profit, coalesce(sum(abs(trade) * half_spread), 0) AS cost
    FROM pair_book_backtest AS book
    LEFT JOIN costs ON costs.ticker = book.ticker AND costs.month = date_trunc('month', date)
    GROUP BY date
), running AS (
    SELECT *, profit - cost AS net_profit, sum(profit - cost) OVER (ORDER BY date) AS running_net_profit FROM days
)
SELECT *, greatest(max(running_net_profit) OVER (ORDER BY date), 0) - running_net_profit AS drawdown FROM running
