SELECT id_estadistica, created_at, updated_at, email, fecha_envio, n_opens, n_clicks
FROM estadistica
UNION ALL
SELECT (SELECT coalesce(max(id_estadistica), 0) FROM estadistica)
         + row_number() OVER (ORDER BY file_name, row_no),
       TIMESTAMP '2024-06-10 06:00:00', TIMESTAMP '2024-06-10 06:00:00',
       email, fecha_envio, n_opens, n_clicks
FROM {{typed_rows}}
WHERE len(broken_limits) = 0
