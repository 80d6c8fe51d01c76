SELECT file_name, row_no, email, coalesce(
  {{email_fault}},
  CASE WHEN lower(split_part(email, '@', 2)) IN {{refused_domains}} THEN 'refused_domain' END
) AS reason
FROM {{scanned_rows}} JOIN {{report_headers}} USING (file_name)
WHERE list_contains(header, 'email') AND reason IS NOT NULL
