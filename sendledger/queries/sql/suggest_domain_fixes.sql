WITH used AS (
  SELECT lower(split_part(email, '@', 2)) AS domain_name, count(*) AS row_count,
         count(DISTINCT lower(email)) AS address_count
  FROM {{flag_valid_email}}
  WHERE email_valid
  GROUP BY ALL
), good AS (
  SELECT lower(domain_name) AS suggestion FROM mail_domains
  GROUP BY ALL
  HAVING bool_and(accepts_mail)
), pairs AS (
  SELECT *, list_distinct(string_split(domain_name || suggestion, '')) AS alphabet
  FROM used, good
  WHERE domain_name NOT IN (FROM good) AND abs(length(domain_name) - length(suggestion)) <= 2
), distances AS (
  -- levenshtein counts bytes, so both names are first spelt with one byte per character.
  SELECT *, levenshtein(
    array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(domain_name, '')], ''),
    array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(suggestion, '')], '')
  ) AS edit_distance
  FROM pairs
)
SELECT d.domain_name, suggestion, edit_distance, d.row_count, d.address_count
FROM distances AS d LEFT JOIN used ON used.domain_name = suggestion
WHERE edit_distance <= 2
QUALIFY row_number() OVER (
  PARTITION BY d.domain_name ORDER BY edit_distance, used.row_count DESC NULLS LAST, suggestion
) = 1
