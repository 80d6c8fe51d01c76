-- The rows of a relation "raw_rows", typed, with the faults of the raw address and values.
SELECT
  * REPLACE (
    CASE WHEN jyv IS NULL THEN 0
         WHEN regexp_full_match(jyv, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
         THEN try_cast(jyv AS DOUBLE) END AS jyv,
    times[1] AS fecha_envio, times[2] AS fecha_open, times[3] AS fecha_click,
    counters[1] AS n_opens, counters[2] AS opens_virales,
    counters[3] AS n_clicks, counters[4] AS clicks_virales
  )
FROM (
  SELECT
    *,
    [CASE WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4} \d\d?:\d\d?') AND t NOT LIKE '%/0000 %'
          THEN try_strptime(t, '%d/%m/%Y %H:%M') END
     FOR t IN [fecha_envio, fecha_open, fecha_click]] AS times,
    [CASE WHEN n IS NULL THEN 0
          WHEN regexp_full_match(n, ' *[+-]?[0-9]+ *') THEN try_cast(n AS BIGINT) END
     FOR n IN [n_opens, opens_virales, n_clicks, clicks_virales]] AS counters
  FROM (
    SELECT
      file_name, row_no, arrived_at,
      nullif(nullif(nullif(COLUMNS(* EXCLUDE (file_name, row_no, arrived_at)), ''), '-'), 'NaN'),
      {{email_fault}} AS fault,
      {{broken_limits}} AS broken_limits
    FROM raw_rows
  )
)
