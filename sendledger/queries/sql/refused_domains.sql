SELECT lower(domain_name) FROM mail_domains WHERE NOT accepts_mail
