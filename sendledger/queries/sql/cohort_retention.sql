WITH cohorts AS (
  SELECT email, min(send_month) AS cohort_month, min(fecha_envio) AS first_send,
         count(*) OVER (PARTITION BY min(send_month)) AS cohort_size
  FROM {{dated_facts}}
  GROUP BY email
)
SELECT cohort_month, date_diff('month', first_send, fecha_envio) AS months_since, cohort_size,
       count(DISTINCT email) AS mailed, count(DISTINCT email) FILTER (n_opens > 0) AS openers,
       openers / cohort_size AS retention
FROM {{dated_facts}} JOIN cohorts USING (email)
GROUP BY cohort_month, months_since, cohort_size
