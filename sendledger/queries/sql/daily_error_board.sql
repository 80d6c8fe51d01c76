WITH errors AS (
  SELECT name_register, created_at::DATE AS error_date,
         if(contains(message_error, ':'), split_part(message_error, ':', 1), 'other') AS kind,
         min(created_at::DATE) OVER (PARTITION BY name_register, message_error) AS first_date
  FROM errores
)
SELECT error_date, kind, count(*) AS error_count,
       count(*) FILTER (error_date = first_date) AS new_errors,
       count(DISTINCT name_register) AS file_count,
       first(name_register ORDER BY of_file DESC, name_register) AS worst_file,
       count(*) / sum(count(*)) OVER (PARTITION BY error_date) AS day_share
FROM (SELECT *, count(*) OVER (PARTITION BY error_date, kind, name_register) AS of_file FROM errors)
GROUP BY error_date, kind
