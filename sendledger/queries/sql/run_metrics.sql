SELECT arrived_at::DATE AS arrival_date, count(*) AS files_found,
       count(*) FILTER (valid_exact) AS files_valid, sum(data_rows)::BIGINT AS rows_found,
       sum(if(valid_exact, data_rows, 0))::BIGINT AS rows_accepted
FROM {{file_verdicts}} JOIN inbox_files USING (file_name)
GROUP BY ALL
