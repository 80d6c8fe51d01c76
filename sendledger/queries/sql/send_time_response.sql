SELECT isodow(fecha_envio) AS send_weekday, hour(fecha_envio) AS send_hour, count(*) AS sends,
       count(*) FILTER (n_opens > 0) / count(*) AS open_rate, count(delay) AS delay_count,
       list(delay ORDER BY delay NULLS LAST)[(delay_count + 1) // 2] AS median_minutes,
       list(delay ORDER BY delay NULLS LAST)[(9 * delay_count + 9) // 10] AS p90_minutes
FROM {{open_delays}}
GROUP BY send_weekday, send_hour
