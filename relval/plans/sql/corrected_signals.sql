-- uses: spreads
SELECT date, stock1, stock2, zscore FROM spreads
