-- After every file, each address adds the counters of the latest file so far that holds it.
WITH upserts AS (
  SELECT s.*, s.file_name = f.file_name AS is_own_file
  FROM {{visitor_file_summaries}} AS s
  JOIN (SELECT DISTINCT file_name FROM report_rows) AS f ON s.file_name <= f.file_name
  QUALIFY s.file_name = max(s.file_name) OVER (PARTITION BY email, f.file_name)
)
SELECT email, first(fecha_primera_visita ORDER BY file_name) AS fecha_primera_visita,
       max(fecha_ultima_visita) AS fecha_ultima_visita, sum(COLUMNS('visitas_.*'))::BIGINT,
       sum(if(is_own_file, 0, visitas_totales))::BIGINT AS overcount
FROM upserts
GROUP BY email
