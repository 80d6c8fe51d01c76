WITH activity AS (
  SELECT created_at, id_bitacora, registers_founds, registers_corrects FROM bitacora
  UNION ALL BY NAME SELECT created_at, id_estadistica FROM estadistica
  UNION ALL BY NAME SELECT created_at, id_error FROM errores
), calendar AS (
  SELECT unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY))::DATE
           AS load_date
  FROM activity
)
SELECT load_date, count(id_bitacora) AS run_count,
       coalesce(sum(registers_founds), 0)::BIGINT AS files_found,
       coalesce(sum(registers_corrects), 0)::BIGINT AS files_valid,
       count(id_estadistica) AS fact_count, count(id_error) AS error_count,
       CASE WHEN count(created_at) = 0 THEN 'idle' WHEN run_count = 0 THEN 'failed'
            WHEN files_valid > files_found THEN 'miscounted'
            WHEN files_valid < files_found THEN 'rejects' ELSE 'ok' END AS health
FROM calendar LEFT JOIN activity ON created_at::DATE = load_date
GROUP BY load_date
