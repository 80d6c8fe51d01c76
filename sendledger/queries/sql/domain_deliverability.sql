SELECT coalesce(d, 'ALL') AS domain_name, coalesce(m, 'ALL') AS send_month, count(*) AS sends,
       count(DISTINCT lower(email)) AS recipients,
       count(*) FILTER (upper(badmail) = 'HARD') AS hard_bounces,
       count(*) FILTER (upper(badmail) = 'SOFT') AS soft_bounces,
       count(*) FILTER (n_opens > 0) AS opened,
       (hard_bounces + soft_bounces) / sends AS bounce_rate
FROM (
  SELECT *, lower(regexp_extract(email, '@([^@]*)\z', 1)) AS d,
         coalesce(strftime(fecha_envio, '%Y-%m'), 'none') AS m
  FROM estadistica
)
GROUP BY CUBE (d, m)
HAVING sends > 0
