WITH split AS (
    SELECT line_id, [trim(part, ' ' || chr(13)) FOR part IN string_split(raw_line, ',')] AS f FROM price_file_lines
), typed AS (
    SELECT line_id, f,
           if(regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f[2] >= '0001',
              try_cast(f[2] AS DATE), NULL) AS day,
           [if(regexp_full_match(part, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(try_cast(part AS DOUBLE)), try_cast(part AS DOUBLE), NULL) FOR part IN f] AS n
    FROM split WHERE f != [''] AND f[1] != 'ticker'
), judged AS (
    SELECT *, CASE WHEN len(f) != 8 THEN 'field_count'
                   WHEN f[1] = '' THEN 'ticker'
                   WHEN day IS NULL THEN 'date'
                   WHEN len([i FOR i IN range(3, 9) IF f[i] != '' AND n[i] IS NULL]) > 0 THEN 'number'
                   WHEN n[6] IS NULL OR n[6] <= 0 OR n[8] < 0 OR n[4] < n[5] THEN 'range' END AS reject_reason
    FROM typed
)
SELECT line_id, f[1] AS ticker, day AS date, n[3] AS open, n[4] AS high, n[5] AS low, n[6] AS close,
       n[7] AS unadjusted_close, n[8] AS volume, reject_reason
FROM judged WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT line_id, reject_reason FROM judged WHERE reject_reason IS NOT NULL
