WITH bounds AS (
  SELECT file_name, row_no, lower(email) AS email,
         least(fecha_envio, fecha_open, fecha_click) AS row_first,
         greatest(fecha_envio, fecha_open, fecha_click) AS row_last
  FROM {{typed_rows}}
)
SELECT *, min(row_first) FILTER (email IS NOT NULL) OVER address AS fecha_primera_visita,
       max(row_last) FILTER (email IS NOT NULL) OVER address AS fecha_ultima_visita,
       nullif(count(email) OVER address, 0) AS visitas_totales
FROM bounds
WINDOW address AS (PARTITION BY email)
