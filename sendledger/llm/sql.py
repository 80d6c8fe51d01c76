"""Naive DuckDB SQL reference queries for two of the reports, using one row per window."""

SEEN_BYTES = """
WITH texts AS (
  SELECT doc_id, regexp_extract_all(hex(encode(coalesce(text, ''))), '..') AS bytes FROM documents
), symbols AS (
  SELECT doc_id, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS place FROM texts
), windows AS (
  SELECT *, string_agg(byte, '') OVER (own ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS content
  FROM symbols
  WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), judged AS (
  SELECT *, length(content) = 100 AND min(doc_id) OVER (PARTITION BY content) < doc_id AS seen
  FROM windows
), covered AS (
  SELECT *, bool_or(seen) OVER (own ROWS 49 PRECEDING) AS removed,
         bool_or(seen) OVER (own ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS follows_removed
  FROM judged
  WINDOW own AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND follows_removed IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
         AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

REPEATED_WORDS = r"""
WITH texts AS (
  SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), symbols AS (
  SELECT doc_id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place
  FROM texts
), windows AS (
  SELECT *, string_agg(word, ' ') OVER (own ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS content
  FROM symbols
  WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), judged AS (
  SELECT *, place + 34 <= total AND count(*) OVER (PARTITION BY content) > 1 AS repeated
  FROM windows
), covered AS (
  SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
  FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
         AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
