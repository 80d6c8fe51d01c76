WITH places AS (
  SELECT file_name, data_rows, unnest(header) AS column_name,
         generate_subscripts(header, 1) AS column_no
  FROM {{report_headers}}
), cells AS (
  SELECT places.*, fields[column_no] AS cell
  FROM places LEFT JOIN {{report_records}} USING (file_name)
)
SELECT file_name, column_no, column_name, data_rows - count(cell) AS null_count,
       CASE WHEN data_rows = 0 THEN 'object'
            WHEN count(cell) = 0 THEN 'float64'
            WHEN count(cell) = data_rows AND bool_and(
              regexp_full_match(cell, ' *[+-]?[0-9]+ *') AND try_cast(cell AS BIGINT) IS NOT NULL
            ) THEN 'int64'
            WHEN bool_and(
              regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            ) THEN 'float64'
            WHEN count(cell) = data_rows AND bool_and(lower(cell) IN ('true', 'false')) THEN 'bool'
            ELSE 'object' END AS inferred_type
FROM cells
GROUP BY file_name, column_no, column_name, data_rows
