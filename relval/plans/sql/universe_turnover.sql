-- uses: loads = every_year, liquid_universe, start_of_year
SELECT universeyear, ticker,
       CASE WHEN previous_marketcap IS NULL THEN 'entered'
            WHEN marketcap IS NULL THEN 'left' ELSE 'stayed' END AS status,
       marketcap, previous_marketcap
FROM liquid_universe
FULL JOIN (SELECT universeyear + 1 AS universeyear, ticker, marketcap AS previous_marketcap FROM liquid_universe)
    USING (universeyear, ticker)
WHERE universeyear IN (SELECT year FROM start_of_year) AND universeyear - 1 IN (SELECT year FROM start_of_year)
