SELECT file_name, arrived_at,
       first_value(file_name) OVER (PARTITION BY body ORDER BY arrived_at, file_name)
         AS original_name,
       line_count
FROM {{discover_reports}}
JOIN (SELECT file_name, list(line_text ORDER BY line_no) AS body FROM inbox_lines GROUP BY ALL)
  USING (file_name)
QUALIFY original_name <> file_name
