-- uses: delivered_master = ticker_master
SELECT ticker, name, category, isdelisted, sector, industry, currency, location, changed_at
FROM ticker_changes
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY changed_at DESC, change_id DESC) = 1 AND op != 'delete'
UNION ALL BY NAME
SELECT * FROM delivered_master ANTI JOIN ticker_changes USING (ticker)
