-- uses: liquid_universe
WITH months AS (
    SELECT ticker, make_date(universeyear, unnest(range(1, 13)), 1) AS startofmonth FROM liquid_universe
), members AS (
    SELECT * FROM months JOIN ticker_changes USING (ticker)
    WHERE epoch_us(changed_at) < epoch_us(startofmonth::TIMESTAMP)
    QUALIFY row_number() OVER (PARTITION BY ticker, startofmonth ORDER BY changed_at DESC, change_id DESC) = 1
        AND op != 'delete'
)
SELECT a.startofmonth, a.ticker AS stock1, b.ticker AS stock2,
       ((a.sector = b.sector) IS TRUE)::BIGINT AS issamesector,
       ((a.industry = b.industry) IS TRUE)::BIGINT AS issameindustry,
       ((a.isdelisted OR b.isdelisted) IS TRUE)::BIGINT AS isdelisted
FROM members AS a JOIN members AS b ON a.startofmonth = b.startofmonth AND a.ticker < b.ticker
