SELECT file_name, row_no, fecha_envio::VARCHAR AS fecha_envio, fecha_open::VARCHAR AS fecha_open,
       fecha_click::VARCHAR AS fecha_click
FROM {{typed_rows}} ANTI JOIN {{date_errors}} USING (file_name)
