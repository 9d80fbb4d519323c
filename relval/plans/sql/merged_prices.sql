-- uses: current_prices, parsed_price_lines
WITH incoming AS (
    SELECT p.* EXCLUDE (line_id, reject_reason), delivered_at AS received_at
    FROM parsed_price_lines AS p JOIN price_file_lines USING (line_id)
    WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY delivered_at DESC, line_id DESC) = 1
), changes AS (
    SELECT i.*, if(c.received_at IS NULL, 'inserted', 'updated') AS action
    FROM incoming AS i LEFT JOIN current_prices AS c USING (ticker, date)
    WHERE c.received_at IS NULL OR i.received_at > c.received_at
)
SELECT * FROM changes
UNION ALL
SELECT *, 'kept' FROM current_prices ANTI JOIN changes USING (ticker, date)
