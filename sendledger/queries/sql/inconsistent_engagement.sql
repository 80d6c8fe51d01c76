SELECT * FROM (
  SELECT id_estadistica, unnest([
    CASE WHEN fecha_open < fecha_envio THEN 'open_before_send' END,
    CASE WHEN fecha_click < fecha_envio THEN 'click_before_send' END,
    CASE WHEN (n_opens > 0) = (fecha_open IS NULL) THEN 'open_mismatch' END,
    CASE WHEN (n_clicks > 0) = (fecha_click IS NULL) THEN 'click_mismatch' END,
    CASE WHEN n_clicks > 0 AND n_opens <= 0 THEN 'click_without_open' END,
    CASE WHEN n_opens < 0 OR opens_virales < 0 OR n_clicks < 0 OR clicks_virales < 0
         THEN 'negative_counter' END
  ]) AS issue, email
  FROM estadistica
)
WHERE issue IS NOT NULL
