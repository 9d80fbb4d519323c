-- uses: book_pairs, traded_signals = corrected_signals
WITH holdings AS (
    SELECT date, unnest([stock1, stock2]) AS ticker, unnest([-zscore, zscore]) / book_size AS holding
    FROM traded_signals JOIN book_pairs USING (stock1, stock2)
    WHERE date_trunc('month', date) = month AND zscore IS NOT NULL
)
SELECT date, ticker, count(*) AS pairs, sum(holding) AS net_position FROM holdings GROUP BY ALL
