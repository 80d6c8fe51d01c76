-- The visitor table after an upsert of the report rows in which visit times only move apart.
SELECT first(email ORDER BY id_visitas NULLS LAST) AS email,
       min(fecha_primera_visita) AS fecha_primera_visita,
       max(fecha_ultima_visita) AS fecha_ultima_visita, sum(COLUMNS('^visitas_'))::BIGINT
FROM (FROM visitante UNION ALL BY NAME FROM {{visitor_summary}} WHERE length(email) <= 100)
GROUP BY lower(email)
