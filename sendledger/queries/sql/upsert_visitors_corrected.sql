WITH batch AS (
  SELECT lower(email) AS address,
         min(least(fecha_envio, fecha_open, fecha_click)) AS first_visit,
         max(greatest(fecha_envio, fecha_open, fecha_click)) AS last_visit,
         count(*) AS visits, count(*) FILTER (year(fecha_envio) = 2024) AS year_visits,
         count(*) FILTER (strftime(fecha_envio, '%Y-%m') = '2024-06') AS month_visits
  FROM {{typed_rows}}
  WHERE fault IS NULL AND length(email) <= 100
  GROUP BY ALL
)
SELECT coalesce(email, address) AS email,
       least(fecha_primera_visita, first_visit) AS fecha_primera_visita,
       greatest(fecha_ultima_visita, last_visit) AS fecha_ultima_visita,
       coalesce(visitas_totales, 0) + coalesce(visits, 0) AS visitas_totales,
       if(year(updated_at) = 2024, visitas_anio_actual, 0) + coalesce(year_visits, 0)
         AS visitas_anio_actual,
       if(strftime(updated_at, '%Y-%m') = '2024-06', visitas_mes_actual, 0)
         + coalesce(month_visits, 0) AS visitas_mes_actual
FROM visitante FULL JOIN batch ON lower(email) = address
