SELECT arrived_at::DATE AS arrival_date,
       CASE WHEN delay IS NULL THEN 'undated' WHEN delay < 0 THEN 'future' WHEN delay < 3 THEN '0-2'
            WHEN delay < 8 THEN '3-7' WHEN delay < 31 THEN '8-30' ELSE '31+' END AS delay_band,
       count(*) AS row_count, count(DISTINCT file_name) AS file_count,
       count(*) FILTER (behind) AS behind_state
FROM (
  SELECT *, arrived_at::DATE - fecha_envio::DATE AS delay,
         EXISTS (FROM visitante AS v
                 WHERE lower(v.email) = lower(r.email)
                   AND greatest(fecha_envio, fecha_open, fecha_click) < fecha_ultima_visita
         ) AS behind
  FROM {{typed_rows}} AS r
)
GROUP BY ALL
