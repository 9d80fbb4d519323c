-- uses: pairs_universe, market_betas
SELECT stock1, stock2, a.beta AS beta1, b.beta AS beta2, a.beta - b.beta AS net_beta
FROM pairs_universe
LEFT JOIN market_betas AS a ON a.ticker = stock1 AND a.year = universeyear
LEFT JOIN market_betas AS b ON b.ticker = stock2 AND b.year = universeyear
