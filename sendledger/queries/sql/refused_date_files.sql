SELECT * FROM {{date_errors}}
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY row_no, column_name) = 1
