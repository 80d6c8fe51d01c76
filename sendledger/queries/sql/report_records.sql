SELECT file_name, arrived_at, row_no, header,
       [CASE WHEN f NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                            '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None',
                            'n/a', 'nan', 'null') THEN f END
        FOR f IN fields] AS fields
FROM {{split_lines}} JOIN {{report_headers}} USING (file_name)
WHERE row_no > 0
