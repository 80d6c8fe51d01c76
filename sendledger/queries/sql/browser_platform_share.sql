SELECT send_month,
       coalesce(nullif(lower(trim(split_part(navegadores, ',', 1), ' ')), ''), '(none)') AS browser,
       coalesce(nullif(lower(trim(split_part(plataformas, ',', 1), ' ')), ''), '(none)')
         AS platform,
       count(*) AS opened, count(*) FILTER (n_clicks > 0) AS clicked,
       count(*) / sum(count(*)) OVER (PARTITION BY send_month) AS month_share
FROM {{dated_facts}}
WHERE n_opens > 0
GROUP BY send_month, browser, platform
