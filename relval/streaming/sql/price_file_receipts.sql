-- uses: parsed_price_lines
SELECT file_name, count(*) - count(p.line_id) AS skipped, count(date) AS accepted, count(reject_reason) AS rejected,
       min(date) AS first_date, max(date) AS last_date
FROM price_file_lines AS l LEFT JOIN parsed_price_lines AS p ON l.line_id = p.line_id GROUP BY file_name
