WITH kept AS (
    SELECT *, if(op = 'delete', 'absent', json_array(sector, industry, isdelisted)::VARCHAR) AS state
    FROM ticker_changes QUALIFY row_number() OVER (PARTITION BY ticker, changed_at ORDER BY change_id DESC) = 1
), transitions AS (
    SELECT * FROM kept QUALIFY state != lag(state, 1, 'absent') OVER (PARTITION BY ticker ORDER BY changed_at)
)
SELECT ticker, changed_at AS valid_from, lead(changed_at) OVER (PARTITION BY ticker ORDER BY changed_at) AS valid_to,
       sector, industry, isdelisted
FROM transitions QUALIFY state != 'absent'
