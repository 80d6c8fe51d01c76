SELECT * FROM {{visitor_summary}} WHERE split_part(email, '@', 2) NOT IN {{refused_domains}}
