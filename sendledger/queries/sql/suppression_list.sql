SELECT email,
       CASE WHEN bool_or(upper(baja) = 'SI') THEN 'unsubscribed'
            WHEN bool_or(upper(badmail) = 'HARD') THEN 'hard_bounce'
            WHEN bool_or(refused) THEN 'refused_domain' END AS reason,
       CASE reason WHEN 'unsubscribed' THEN min(fecha_envio) FILTER (upper(baja) = 'SI')
                   WHEN 'hard_bounce' THEN min(fecha_envio) FILTER (upper(badmail) = 'HARD') END
         AS flagged_at,
       max(fecha_envio) AS last_sent
FROM (
  SELECT * REPLACE (lower(email) AS email),
         contains(email, '@') AND lower(string_split(email, '@')[-1])
           IN (SELECT lower(domain_name) FROM mail_domains WHERE NOT accepts_mail) AS refused
  FROM estadistica
)
GROUP BY email
HAVING reason IS NOT NULL
