WITH runs AS (
    SELECT process_uuid, min(run_timestamp) FILTER (records_processed IS NULL) AS started_at,
           max(run_timestamp) FILTER (records_processed IS NOT NULL) AS finished_at,
           arg_max(records_processed, run_timestamp) FILTER (records_processed IS NOT NULL) AS records_processed
    FROM load_history GROUP BY process_uuid
)
SELECT *, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS seconds,
       CASE WHEN finished_at IS NOT NULL THEN 'finished'
            WHEN (SELECT epoch_us(max(run_timestamp)) FROM load_history) - epoch_us(started_at) > 1800e6
                THEN 'timed_out'
            ELSE 'running' END AS status
FROM runs
