-- uses: ticker_master
SELECT coalesce(m.ticker, s.ticker) AS ticker, m.sector AS master_sector, m.industry AS master_industry,
       s.sector, s.industry,
       CASE WHEN s.ticker IS NULL THEN 'not_in_sectors'
            WHEN m.ticker IS NULL THEN 'not_in_master'
            WHEN lower(trim(m.sector, ' ')) IS DISTINCT FROM lower(trim(s.sector, ' '))
              OR lower(trim(m.industry, ' ')) IS DISTINCT FROM lower(trim(s.industry, ' ')) THEN 'different'
            WHEN m.sector IS DISTINCT FROM s.sector OR m.industry IS DISTINCT FROM s.industry THEN 'spelling'
       END AS issue
FROM ticker_master AS m FULL JOIN (SELECT DISTINCT * FROM sectors) AS s ON m.ticker = s.ticker WHERE issue IS NOT NULL
