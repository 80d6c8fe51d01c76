SELECT *, domain_status <> 'refused' AS deliverable
FROM (
  SELECT *,
         CASE WHEN domain_name IN {{refused_domains}}
              THEN 'refused'
              WHEN domain_name IN (SELECT lower(domain_name) FROM mail_domains WHERE accepts_mail)
              THEN 'accepted'
              ELSE 'unknown' END AS domain_status
  FROM (
    SELECT file_name, row_no, lower(split_part(email, '@', 2)) AS domain_name
    FROM {{flag_valid_email}}
    WHERE email_valid
  )
)
