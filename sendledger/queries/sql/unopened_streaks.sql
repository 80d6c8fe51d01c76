WITH numbered AS (
  SELECT *, count(*) FILTER (engaged) OVER (PARTITION BY email ORDER BY fecha_envio, id_estadistica)
              AS streak_no
  FROM (SELECT *, n_opens > 0 OR n_clicks > 0 AS engaged FROM {{dated_facts}})
), streaks AS (
  SELECT email, streak_no, count(*) AS sends, count(*) FILTER (NOT engaged) AS ignored,
         max(fecha_envio) FILTER (engaged) AS engaged_send
  FROM numbered
  GROUP BY ALL
)
SELECT email, sum(sends)::BIGINT AS sends, max(ignored) AS longest_streak,
       arg_max(ignored, streak_no) AS current_streak, max(engaged_send) AS last_engaged_send
FROM streaks
GROUP BY email
