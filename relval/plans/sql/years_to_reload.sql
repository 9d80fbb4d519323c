WITH stages AS (
    SELECT year_processed, unnest(range(6)) AS step,
           unnest(['load_liquid_universe', 'load_pairs_universe', 'load_spreads',
                   'load_lsr_feature', 'load_ed_feature', 'load_yearly_scores']) AS process_name
    FROM (SELECT DISTINCT year_processed FROM load_history WHERE year_processed IS NOT NULL)
), last_rows AS (
    SELECT * FROM load_history
    QUALIFY row_number() OVER (PARTITION BY year_processed, process_name
                               ORDER BY run_timestamp DESC, process_uuid DESC) = 1
), judged AS (
    SELECT year_processed, step, process_name,
           CASE WHEN run_timestamp IS NULL THEN 'missing'
                WHEN records_processed IS NULL THEN 'unfinished'
                WHEN run_timestamp < lag(run_timestamp) OVER (PARTITION BY year_processed ORDER BY step) THEN 'outdated'
           END AS fault
    FROM stages LEFT JOIN last_rows USING (year_processed, process_name)
), late AS (
    SELECT year(date) AS year_processed, count(DISTINCT (ticker, date)) AS bars
    FROM daily_prices
    LEFT JOIN (SELECT year_processed AS year, max(run_timestamp) AS loaded_at FROM load_history
               WHERE process_name = 'load_spreads' AND records_processed IS NOT NULL GROUP BY ALL) ON year = year(date)
    WHERE loaded_at IS NULL OR received_at > loaded_at GROUP BY ALL
)
SELECT year_processed, arg_min(process_name, step) FILTER (fault IS NOT NULL) AS restart_stage,
       arg_min(fault, step) FILTER (fault IS NOT NULL) AS reason, coalesce(max(bars), 0) AS late_bars
FROM judged LEFT JOIN late USING (year_processed) GROUP BY year_processed
