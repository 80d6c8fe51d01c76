-- Every fact and error with the run that wrote it, if any.
SELECT *, (SELECT min(id_bitacora) FROM {{run_spans}}
           WHERE created_at BETWEEN started_at AND ended_at) AS id_bitacora
FROM (
  SELECT 'estadistica' AS table_name, id_estadistica AS row_id, created_at, email FROM estadistica
  UNION ALL BY NAME
  SELECT 'errores' AS table_name, id_error AS row_id, created_at, name_register FROM errores
)
