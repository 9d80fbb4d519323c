-- The bars that each year's load sees, December's lead-in included.
-- uses: loads = one_year, deliveries = clean_deliveries
SELECT year, d.*
FROM loads
JOIN deliveries AS d ON date BETWEEN make_date(year - 1, 12, 1) AND make_date(year, 12, 31)
WHERE received_at < cutoff
QUALIFY received_at = max(received_at) OVER (PARTITION BY year, ticker, date)
