SELECT *, opened / sends AS open_rate,
       sum(opened) OVER trailing_week / sum(sends) OVER trailing_week AS open_rate_7d
FROM (
  SELECT fecha_envio::DATE AS send_date, count(*) AS sends, count(DISTINCT email) AS recipients,
         count(*) FILTER (upper(badmail) IN ('HARD', 'SOFT')) AS bounced,
         count(*) FILTER (upper(baja) = 'SI') AS unsubscribed,
         count(*) FILTER (n_opens > 0) AS opened, count(*) FILTER (n_clicks > 0) AS clicked,
         sum(n_opens)::BIGINT AS total_opens, sum(n_clicks)::BIGINT AS total_clicks,
         sum(opens_virales)::BIGINT AS viral_opens, sum(clicks_virales)::BIGINT AS viral_clicks
  FROM {{dated_facts}}
  GROUP BY ALL
)
WINDOW trailing_week AS (ORDER BY send_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
