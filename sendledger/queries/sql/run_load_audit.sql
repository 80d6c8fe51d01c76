SELECT id_bitacora, started_at, count(email) AS fact_count,
       count(DISTINCT lower(email)) AS address_count, count(name_register) AS error_count,
       count(DISTINCT name_register) AS error_files
FROM {{run_spans}} LEFT JOIN {{written_rows}} USING (id_bitacora)
GROUP BY ALL
