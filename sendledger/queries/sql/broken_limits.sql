-- An expression: the limits of the fact table that a raw row breaks.
list_filter(
  [{'column_name': 'email', 'broken_rule': 'not_null', 'bad_value': NULL::VARCHAR,
    'broken': coalesce(email, '') IN ('', '-', 'NaN')}]
  || [{'column_name': f[1], 'broken_rule': 'too_long', 'bad_value': f[2],
       'broken': f[2] <> 'NaN' AND length(f[2]) > f[3]}
      FOR f IN [('email', email, 100), ('badmail', badmail, 20), ('baja', baja, 2),
                ('links', links, 25), ('ips', ips, 50), ('navegadores', navegadores, 100),
                ('plataformas', plataformas, 100)]]
  || [{'column_name': f[1], 'broken_rule': 'int_range', 'bad_value': f[2],
       'broken': f[2] NOT IN ('', '-', 'NaN') AND (
         NOT regexp_full_match(f[2], ' *[+-]?[0-9]+ *') OR try_cast(f[2] AS INTEGER) IS NULL)}
      FOR f IN [('n_opens', n_opens), ('opens_virales', opens_virales),
                ('n_clicks', n_clicks), ('clicks_virales', clicks_virales)]],
  lambda finding: finding.broken
)
