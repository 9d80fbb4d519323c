-- uses: run_states
SELECT process_uuid, process_name, year_processed, records_processed,
       lag(records_processed)
           OVER (PARTITION BY process_name, year_processed ORDER BY run_timestamp, process_uuid) AS previous_records,
       (10 * abs(records_processed::HUGEINT - previous_records) > previous_records) IS TRUE AS drifted
FROM run_states WHERE process_name IS NOT NULL AND year_processed IS NOT NULL AND records_processed IS NOT NULL
