SELECT email, count(*) AS sends, max(pressure) AS peak_pressure,
       first(fecha_envio ORDER BY pressure DESC, fecha_envio) AS peak_at,
       arg_max(pressure, fecha_envio) AS last_pressure
FROM (
  SELECT *, count(*) OVER (
    PARTITION BY email ORDER BY fecha_envio
    RANGE BETWEEN (INTERVAL 168 HOURS - INTERVAL 1 MICROSECOND) PRECEDING AND CURRENT ROW
  ) AS pressure
  FROM {{dated_facts}}
)
GROUP BY email
