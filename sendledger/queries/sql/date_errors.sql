SELECT file_name, row_no, column_name, bad_value
FROM (
  SELECT file_name, row_no, unnest(['fecha_envio', 'fecha_open', 'fecha_click']) AS column_name,
         unnest([r.fecha_envio, r.fecha_open, r.fecha_click]) AS bad_value,
         unnest([t.fecha_envio, t.fecha_open, t.fecha_click]) AS parsed
  FROM report_rows AS r JOIN {{typed_rows}} AS t USING (file_name, row_no)
)
WHERE parsed IS NULL AND bad_value NOT IN ('', '-', 'NaN')
