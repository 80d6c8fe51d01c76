WITH daily AS (
  SELECT lower(email) AS address, arrived_at::DATE AS run_date,
         min(least(fecha_envio, fecha_open, fecha_click)) AS first_visit,
         max(greatest(fecha_envio, fecha_open, fecha_click)) AS last_visit,
         count(*) AS visits,
         count(*) FILTER (year(fecha_envio) = year(arrived_at)) AS year_visits,
         count(*) FILTER (month(fecha_envio) = month(arrived_at)) AS month_visits
  FROM {{inbox_facts}}
  WHERE fault IS NULL
  GROUP BY ALL
), batch AS (
  SELECT address, first(first_visit ORDER BY run_date) AS first_visit,
         last(last_visit ORDER BY run_date) AS last_visit, sum(visits) AS visits,
         sum(year_visits) AS year_visits, sum(month_visits) AS month_visits, count(*) AS runs
  FROM daily
  GROUP BY address
)
SELECT merged.* EXCLUDE (outcome), coalesce(runs, 0) AS runs_touched
FROM {{merged_visitors}} AS merged LEFT JOIN batch ON address = lower(email)
