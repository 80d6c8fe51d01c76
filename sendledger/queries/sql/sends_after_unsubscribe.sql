SELECT s.id_estadistica, s.email, s.fecha_envio, max(u.fecha_envio) AS unsubscribed_at,
       s.fecha_envio::DATE - unsubscribed_at::DATE AS days_after
FROM {{dated_facts}} AS s
JOIN {{dated_facts}} AS u
  ON u.email = s.email AND upper(u.baja) = 'SI' AND u.fecha_envio < s.fecha_envio
GROUP BY s.id_estadistica, s.email, s.fecha_envio
