-- uses: spreads, pairs_universe
WITH readings AS (
    SELECT unnest([stock1, stock2]) AS ticker, date, unnest([zscore, -zscore]) AS reading
    FROM spreads JOIN pairs_universe USING (stock1, stock2) WHERE issameindustry = 1 AND zscore IS NOT NULL
)
SELECT ticker, date, count(*) AS peers, avg(reading) AS mean_zscore,
       count(*) FILTER (reading > 2) AS dear_against, count(*) FILTER (reading < -2) AS cheap_against
FROM readings GROUP BY ALL
