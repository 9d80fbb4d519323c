-- uses: daily_lsr
WITH weekly AS MATERIALIZED (
    SELECT stock1, stock2, (date - DATE '1969-12-29') // 7 AS week, count(*) AS days, sum(lsr) AS earned
    FROM daily_lsr WHERE lsr IS NOT NULL GROUP BY ALL
), tested AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY stock1, stock2) AS pair, stock1, stock2, sum(days)::BIGINT AS terms,
           sqrt(sum(earned * earned)) AS length, sum(earned) / length AS statistic
    FROM weekly GROUP BY stock1, stock2 HAVING terms >= 60 AND length >= 1e-12
), signs AS (
    SELECT week, draw, if(md5(draw || ':' || week) < '8', 1, -1) AS sign
    FROM (SELECT DISTINCT week FROM weekly), range(999) AS draws(draw)
), drawn AS (
    SELECT pair, statistic, draw, sum(sign * earned / length) AS own,
           max(sum(sign * earned / length)) OVER (PARTITION BY draw ORDER BY statistic) AS best_rival
    FROM tested JOIN weekly USING (stock1, stock2) JOIN signs USING (week) GROUP BY pair, statistic, draw
), chances AS (
    SELECT pair, (1 + count(*) FILTER (own >= statistic - 1e-9)) / 1000 AS p_value,
           (1 + count(*) FILTER (best_rival >= statistic - 1e-9)) / 1000 AS step_p_value
    FROM drawn GROUP BY pair
)
SELECT stock1, stock2, terms, statistic, p_value, max(step_p_value) OVER (ORDER BY statistic DESC) AS screen_p_value,
       screen_p_value <= 0.05 AS significant
FROM tested JOIN chances USING (pair)
