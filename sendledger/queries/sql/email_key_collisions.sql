WITH spellings AS (
  SELECT email AS spelling, file_name, row_no FROM {{flag_valid_email}} WHERE email_valid
  UNION ALL BY NAME
  SELECT email AS spelling, id_visitas FROM visitante
)
SELECT lower(spelling) AS email, count(DISTINCT spelling) AS spelling_count,
       count(row_no) AS batch_rows, count(id_visitas) > 0 AS stored,
       first(spelling ORDER BY id_visitas NULLS LAST, file_name, row_no) AS kept_spelling
FROM spellings
GROUP BY ALL
HAVING spelling_count > 1
