-- uses: spreads, pairs_universe
WITH sides AS (
    SELECT date, stock1, stock2, if(abs(zscore) > 2, sign(zscore), 0)::BIGINT AS side, zscore
    FROM spreads JOIN pairs_universe USING (stock1, stock2) WHERE issameindustry = 1
)
SELECT * FROM sides QUALIFY side != 0 AND side != lag(side, 1, 0) OVER (PARTITION BY stock1, stock2 ORDER BY date)
