WITH headers AS (
  SELECT *, [n FOR n IN {{agreed_header}} IF NOT list_contains(header, n)] AS absent
  FROM {{report_headers}}
)
SELECT file_name, 'empty_file' AS error_code, '' AS detail FROM headers WHERE header IS NULL
UNION ALL
SELECT file_name, 'column_count', len(header)::VARCHAR FROM headers WHERE len(header) <> 15
UNION ALL
SELECT file_name, 'column_names', array_to_string(absent, ', ') FROM headers WHERE len(absent) > 0
UNION ALL
SELECT file_name, 'long_row', min(row_no)::VARCHAR
FROM {{report_records}}
WHERE len(fields) > len(header)
GROUP BY file_name
UNION ALL
SELECT file_name, 'column_types', string_agg(column_name, ', ' ORDER BY column_no)
FROM {{profile_column_types}}
WHERE column_no <= 15 AND inferred_type <> CASE
  WHEN column_no = 2 THEN 'float64' WHEN column_no IN (7, 8, 10, 11) THEN 'int64' ELSE 'object' END
GROUP BY file_name
