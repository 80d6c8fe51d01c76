-- The fields of every line of every report that isn't blank. The header has row_no 0.
WITH texts AS (
  SELECT file_name, line_no,
         regexp_replace(
           CASE WHEN line_no = min(line_no) OVER (PARTITION BY file_name)
                THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END,
           '\r$', '') AS line_text
  FROM inbox_lines SEMI JOIN {{discover_reports}} USING (file_name)
)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS row_no,
       [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM texts
WHERE NOT regexp_full_match(line_text, ' *')
