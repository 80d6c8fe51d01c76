SELECT email, min(fecha_primera_visita) AS fecha_primera_visita,
       max(fecha_ultima_visita) AS fecha_ultima_visita, arg_max(COLUMNS('visitas_.*'), file_name),
       max(file_name) AS last_file
FROM {{visitor_file_summaries}}
GROUP BY email
