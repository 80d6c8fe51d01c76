-- The visitor table after the upsert of a relation "batch".
SELECT coalesce(email, address) AS email,
       if(email IS NULL, first_visit, fecha_primera_visita) AS fecha_primera_visita,
       if(address IS NULL, fecha_ultima_visita, last_visit) AS fecha_ultima_visita,
       (coalesce(visitas_totales, 0) + coalesce(visits, 0))::BIGINT AS visitas_totales,
       (coalesce(visitas_anio_actual, 0) + coalesce(year_visits, 0))::BIGINT AS visitas_anio_actual,
       (coalesce(visitas_mes_actual, 0) + coalesce(month_visits, 0))::BIGINT AS visitas_mes_actual,
       CASE WHEN email IS NULL THEN 'inserted' WHEN address IS NULL THEN 'kept' ELSE 'updated' END
         AS outcome
FROM visitante FULL JOIN batch ON lower(email) = address
