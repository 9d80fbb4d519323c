-- uses: run_states
SELECT whole.process_uuid, whole.year_processed, whole.records_processed,
       count(stage.process_uuid) AS stages, count(stage.records_processed) AS finished_stages,
       sum(stage.records_processed)::BIGINT AS stage_records,
       CASE WHEN whole.records_processed IS NULL THEN 'unfinished'
            WHEN stages = 6 AND finished_stages = 6 AND stage_records = whole.records_processed THEN 'ok'
            ELSE 'inconsistent' END AS status
FROM run_states AS whole LEFT JOIN run_states AS stage ON stage.parent_process_uuid = whole.process_uuid
WHERE whole.process_name IN ('load_features', 'load_iterative')
GROUP BY whole.process_uuid, whole.year_processed, whole.records_processed
