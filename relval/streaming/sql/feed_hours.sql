WITH senders AS (
    SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, ticker, count(*) AS sent,
           count(*) FILTER (epoch(received_at) - epoch(date) >= 48 * 3600) AS late
    FROM (SELECT DISTINCT ticker, date, received_at FROM daily_prices) GROUP BY ALL
)
SELECT hour_start, sum(sent)::BIGINT AS versions, count(*) AS ticker_count, sum(late)::BIGINT AS late_versions,
       first(ticker ORDER BY sent DESC, ticker) AS busiest_ticker, max(sent) AS busiest_versions
FROM senders GROUP BY hour_start
