SELECT file_name, arrived_at, count(line_no) AS line_count,
       coalesce(sum(strlen(line_text) + 1), 0)::BIGINT AS size_bytes
FROM inbox_files LEFT JOIN inbox_lines USING (file_name)
WHERE file_name LIKE 'report%.txt' AND file_name NOT LIKE '%/%'
GROUP BY ALL
