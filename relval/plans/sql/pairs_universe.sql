-- uses: liquid_universe, ticker_master
WITH members AS (SELECT * FROM liquid_universe JOIN ticker_master USING (ticker))
SELECT a.universeyear, a.ticker AS stock1, b.ticker AS stock2,
       ((a.sector = b.sector) IS TRUE)::BIGINT AS issamesector,
       ((a.industry = b.industry) IS TRUE)::BIGINT AS issameindustry,
       ((a.isdelisted OR b.isdelisted) IS TRUE)::BIGINT AS isdelisted
FROM members AS a JOIN members AS b ON a.universeyear = b.universeyear AND a.ticker < b.ticker
