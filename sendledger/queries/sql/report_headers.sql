SELECT file_name, arrived_at, any_value(fields) FILTER (row_no = 0) AS header,
       coalesce(max(row_no), 0) AS data_rows
FROM {{discover_reports}} LEFT JOIN {{split_lines}} USING (file_name)
GROUP BY ALL
