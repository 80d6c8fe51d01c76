SELECT id_estadistica, created_at, email, fecha_envio, count(*) OVER copies - 1 AS copies_removed
FROM estadistica
WINDOW copies AS (
  PARTITION BY email, jyv, badmail, baja, fecha_envio, fecha_open, n_opens, opens_virales,
               fecha_click, n_clicks, clicks_virales, links, ips, navegadores, plataformas)
QUALIFY row_number() OVER (copies ORDER BY created_at, id_estadistica) = 1
