SELECT file_name, row_no, arrived_at,
       fields[list_position(header, 'email')] AS email,
       fields[list_position(header, 'jyv')] AS jyv,
       fields[list_position(header, 'Badmail')] AS badmail,
       fields[list_position(header, 'Baja')] AS baja,
       fields[list_position(header, 'Fecha envio')] AS fecha_envio,
       fields[list_position(header, 'Fecha open')] AS fecha_open,
       fields[list_position(header, 'Opens')] AS n_opens,
       fields[list_position(header, 'Opens virales')] AS opens_virales,
       fields[list_position(header, 'Fecha click')] AS fecha_click,
       fields[list_position(header, 'Clicks')] AS n_clicks,
       fields[list_position(header, 'Clicks virales')] AS clicks_virales,
       fields[list_position(header, 'Links')] AS links,
       fields[list_position(header, 'IPs')] AS ips,
       fields[list_position(header, 'Navegadores')] AS navegadores,
       fields[list_position(header, 'Plataformas')] AS plataformas
FROM {{report_records}}
