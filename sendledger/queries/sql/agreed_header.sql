-- An expression: the header names in their agreed order.
['email', 'jyv', 'Badmail', 'Baja', 'Fecha envio', 'Fecha open', 'Opens', 'Opens virales',
 'Fecha click', 'Clicks', 'Clicks virales', 'Links', 'IPs', 'Navegadores', 'Plataformas']
