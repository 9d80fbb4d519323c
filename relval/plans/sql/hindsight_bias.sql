-- uses: replay_live_signals
WITH traded AS (
    SELECT *, coalesce(spreadclose - lag(spreadclose) OVER history, 0) AS spread_return,
           lag(zscore) OVER history AS last_zscore,
           lag(if(on_time, [known_zscore], NULL) IGNORE NULLS) OVER history AS last_timely,
           if(abs(zscore) > 2, sign(zscore), 0) AS side,
           if(abs(known_zscore) > 2, sign(known_zscore), 0) AS live_side
    FROM replay_live_signals JOIN (SELECT date, stock1, stock2, spreadclose FROM spreads) USING (date, stock1, stock2)
    WINDOW history AS (PARTITION BY stock1, stock2 ORDER BY date)
), totals AS (
    SELECT stock1, stock2, count(*) AS days, count(*) FILTER (NOT on_time) AS late_days,
           count(*) FILTER (on_time AND (abs(zscore - known_zscore) > 0.01
                                         OR (zscore IS NULL) != (known_zscore IS NULL))) AS revised_days,
           count(*) FILTER (live_side != 0 AND live_side != side) AS false_alerts,
           count(*) FILTER (side != 0 AND live_side != side) AS missed_alerts,
           sum(-last_zscore * spread_return) AS lsr_sum, sum(-last_timely[1] * spread_return) AS live_lsr_sum
    FROM traded GROUP BY stock1, stock2
)
SELECT *, coalesce(lsr_sum, 0) - coalesce(live_lsr_sum, 0) AS hindsight,
       row_number() OVER (ORDER BY round(lsr_sum, 9) DESC NULLS LAST, stock1, stock2) AS lsr_rank,
       row_number() OVER (ORDER BY round(live_lsr_sum, 9) DESC NULLS LAST, stock1, stock2) AS live_lsr_rank
FROM totals
