-- An expression: why the column "email" is invalid, or null.
CASE
  WHEN email IS NULL OR email = '' THEN 'missing'
  WHEN len(string_split(email, '@')) <> 2 THEN 'at_sign'
  WHEN NOT list_bool_and([
    regexp_full_match(run, '[\p{L}\p{N}!#$%&''*+/=?^_`{|}~-]+')
    FOR run IN string_split(split_part(email, '@', 1), '.')
  ]) THEN 'local_part'
  WHEN NOT regexp_matches(split_part(email, '@', 2), '\..*\p{L}\z') OR NOT list_bool_and([
    regexp_full_match(part, '[\p{L}\p{N}-]+') AND length(part) <= 63 AND trim(part, '-') = part
    FOR part IN string_split(split_part(email, '@', 2), '.')
  ]) THEN 'domain'
  WHEN length(split_part(email, '@', 1)) > 64 OR length(email) > 254 THEN 'too_long'
  WHEN lower(string_split(email, '.')[-1])
    IN ('arpa', 'invalid', 'local', 'localhost', 'onion', 'test') THEN 'reserved_domain'
END
