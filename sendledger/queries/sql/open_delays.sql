SELECT *, CASE WHEN fecha_open >= fecha_envio THEN date_sub('minute', fecha_envio, fecha_open) END
            AS delay
FROM {{dated_facts}}
