-- uses: loads = every_year, liquid_universe
SELECT * FROM liquid_universe
