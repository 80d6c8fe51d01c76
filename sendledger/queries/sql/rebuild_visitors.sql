SELECT lower(email) AS email,
       min(least(fecha_envio, fecha_open, fecha_click)) AS fecha_primera_visita,
       max(greatest(fecha_envio, fecha_open, fecha_click)) AS fecha_ultima_visita,
       count(*) AS visitas_totales,
       count(*) FILTER (year(fecha_envio) = 2024) AS visitas_anio_actual,
       count(*) FILTER (strftime(fecha_envio, '%Y-%m') = '2024-05') AS visitas_mes_actual
FROM estadistica
WHERE {{email_fault}} IS NULL
GROUP BY ALL
