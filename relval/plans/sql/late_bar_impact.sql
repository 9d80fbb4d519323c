-- uses: replay_live_signals
WITH cutoffs AS (
    SELECT DISTINCT date AS day, (date + INTERVAL 36 HOUR) AT TIME ZONE 'UTC' AS cutoff FROM spreads
), faulty AS MATERIALIZED (
    SELECT day, ticker, date, bool_and(received_at >= cutoff) AS missing
    FROM cutoffs JOIN clean_deliveries ON date BETWEEN make_date(year(day) - 1, 12, 1) AND day
    WHERE ticker IN (SELECT ticker FROM liquid_universe)
    GROUP BY day, ticker, date
    HAVING missing OR arg_max_null(close, received_at) FILTER (received_at < cutoff)
                      IS DISTINCT FROM arg_max_null(close, received_at)
), windows AS (
    SELECT date AS day, stock1, stock2, unnest([stock1, stock2]) AS ticker, list(date) OVER recent AS dates
    FROM pair_closes
    WINDOW recent AS (PARTITION BY stock1, stock2 ORDER BY date ROWS (SELECT "window" - 1 FROM constants) PRECEDING)
), sides AS (
    SELECT date AS day, stock1, stock2, if(abs(zscore) > 2, sign(zscore), 0) AS side,
           if(abs(known_zscore) > 2, sign(known_zscore), 0) AS live_side
    FROM replay_live_signals
), reached AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY day, stock1, stock2) AS culprits
    FROM (SELECT day, stock1, stock2, ticker, unnest(dates) AS date FROM windows) JOIN faulty USING (day, ticker, date)
)
SELECT ticker, date, max(day) AS last_signal,
       count(*) FILTER (missing) AS missing_signals, count(*) FILTER (NOT missing) AS misstated_signals,
       count(*) FILTER (live_side != 0 AND live_side != side) AS false_alerts,
       count(*) FILTER (side != 0 AND live_side != side) AS missed_alerts,
       sum((live_side != side)::INT / culprits) AS blame
FROM reached JOIN sides USING (day, stock1, stock2) GROUP BY ticker, date
