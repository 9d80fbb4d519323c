-- uses: fund_fills
SELECT * EXCLUDE (capital, participation) FROM fund_fills
