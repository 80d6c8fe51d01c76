SELECT * REPLACE (lower(email) AS email), strftime(fecha_envio, '%Y-%m') AS send_month
FROM estadistica
WHERE fecha_envio IS NOT NULL
