SELECT * EXCLUDE (file_name, row_no, arrived_at) REPLACE (lower(email) AS email), file_name, row_no,
       count(*) OVER (PARTITION BY lower(email)) - 1 AS rows_dropped
FROM report_rows
WHERE email NOT IN ('', '-', 'NaN')
QUALIFY row_number() OVER (PARTITION BY lower(email) ORDER BY file_name DESC, row_no DESC) = 1
