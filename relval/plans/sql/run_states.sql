SELECT * FROM load_history QUALIFY row_number() OVER (PARTITION BY process_uuid ORDER BY run_timestamp DESC) = 1
