WITH flagged AS (
  SELECT file_name, {{email_fault}} IS NOT NULL AS bad_email,
         EXISTS (FROM {{date_errors}} AS d WHERE d.file_name = r.file_name AND d.row_no = r.row_no)
           AS bad_date,
         len({{broken_limits}}) > 0 AS over_limit,
         row_no > min(row_no) OVER (
           PARTITION BY file_name, email, jyv, badmail, baja, fecha_envio, fecha_open, n_opens,
                        opens_virales, fecha_click, n_clicks, clicks_virales, links, ips,
                        navegadores, plataformas) AS repeated
  FROM report_rows AS r
)
SELECT file_name, count(*) AS data_rows, count(*) FILTER (bad_email) AS bad_email_rows,
       count(*) FILTER (bad_date) AS bad_date_rows, count(*) FILTER (over_limit) AS over_limit_rows,
       count(*) FILTER (repeated) AS repeated_rows,
       count(*) FILTER (NOT (bad_email OR bad_date OR over_limit OR repeated)) AS clean_rows,
       clean_rows / data_rows AS clean_share
FROM flagged
GROUP BY file_name
