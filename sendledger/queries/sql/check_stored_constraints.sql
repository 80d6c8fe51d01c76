WITH counts AS (
  UNPIVOT (
    SELECT 'estadistica' AS table_name,
           count(*) - count(DISTINCT id_estadistica) AS "id_estadistica unique",
           count(*) - count(COLUMNS('^(email|n_.*|.*_virales)$')) AS "\0 not_null",
           count(COLUMNS('^(id_.*|n_.*|.*_virales)$'))
             - count(try_cast(COLUMNS('^(id_.*|n_.*|.*_virales)$') AS INTEGER)) AS "\0 int_range",
           count(*) FILTER (length(email) > 100) AS "email too_long",
           count(*) FILTER (length(badmail) > 20) AS "badmail too_long",
           count(*) FILTER (length(baja) > 2) AS "baja too_long",
           count(*) FILTER (length(links) > 25) AS "links too_long",
           count(*) FILTER (length(ips) > 50) AS "ips too_long",
           count(*) FILTER (length(navegadores) > 100) AS "navegadores too_long",
           count(*) FILTER (length(plataformas) > 100) AS "plataformas too_long"
    FROM estadistica
    UNION ALL BY NAME
    SELECT 'visitante' AS table_name,
           count(*) - count(DISTINCT id_visitas) AS "id_visitas unique",
           count(email) - count(DISTINCT lower(email)) AS "email unique",
           count(*) - count(COLUMNS('^(email|visitas_.*)$')) AS "\0 not_null",
           count(COLUMNS('^(id_.*|visitas_.*)$'))
             - count(try_cast(COLUMNS('^(id_.*|visitas_.*)$') AS INTEGER)) AS "\0 int_range",
           count(*) FILTER (length(email) > 100) AS "email too_long"
    FROM visitante
    UNION ALL BY NAME
    SELECT 'errores' AS table_name,
           count(*) - count(DISTINCT id_error) AS "id_error unique",
           count(*) - count(COLUMNS('^(name_register|message_error)$')) AS "\0 not_null",
           count(*) - count(try_cast(id_error AS INTEGER)) AS "id_error int_range",
           count(*) FILTER (length(name_register) > 100) AS "name_register too_long",
           count(*) FILTER (length(message_error) > 255) AS "message_error too_long"
    FROM errores
    UNION ALL BY NAME
    SELECT 'bitacora' AS table_name,
           count(*) - count(DISTINCT id_bitacora) AS "id_bitacora unique",
           count(*) - count(COLUMNS('^(registers_.*|processing_time)$')) AS "\0 not_null",
           count(COLUMNS('^(id_.*|registers_.*)$'))
             - count(try_cast(COLUMNS('^(id_.*|registers_.*)$') AS INTEGER)) AS "\0 int_range"
    FROM bitacora
  ) ON COLUMNS(* EXCLUDE table_name) INTO NAME checked VALUE bad_rows
)
SELECT table_name, split_part(checked, ' ', 1) AS column_name, split_part(checked, ' ', 2) AS rule,
       bad_rows
FROM counts
