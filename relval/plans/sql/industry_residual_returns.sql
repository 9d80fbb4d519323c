-- uses: clean_returns, classified_tickers
SELECT ticker, date, count(*) OVER rest AS peers, avg(daily_returns) OVER rest AS peer_return,
       daily_returns - peer_return AS residual
FROM clean_returns JOIN classified_tickers USING (ticker) WHERE daily_returns IS NOT NULL
WINDOW rest AS (
    PARTITION BY sector, industry, date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
