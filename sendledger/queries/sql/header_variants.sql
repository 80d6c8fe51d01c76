SELECT min(file_name) AS first_file, header AS header_names, count(*) AS file_count,
       sum(data_rows)::BIGINT AS data_rows,
       min(arrived_at) AS first_arrived, max(arrived_at) AS last_arrived,
       len([n FOR n IN {{agreed_header}} IF NOT list_contains(header, n)]) AS missing_names,
       len([n FOR n IN header IF NOT list_contains({{agreed_header}}, n)]) AS unknown_names
FROM {{report_headers}}
WHERE header IS NOT NULL
GROUP BY header
