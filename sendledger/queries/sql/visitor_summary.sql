SELECT email, min(fecha_primera_visita) AS fecha_primera_visita,
       max(fecha_ultima_visita) AS fecha_ultima_visita, sum(COLUMNS('visitas_.*'))::BIGINT
FROM {{visitor_file_summaries}}
GROUP BY email
