-- uses: clean_deliveries
SELECT * FROM clean_deliveries QUALIFY received_at = max(received_at) OVER (PARTITION BY ticker, date)
