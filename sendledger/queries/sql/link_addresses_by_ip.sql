WITH RECURSIVE uses AS (
  SELECT * FROM (
    SELECT DISTINCT lower(email) AS email, trim(unnest(string_split(ips, ',')), ' ') AS ip
    FROM estadistica
  )
  WHERE ip <> ''
  QUALIFY count(*) OVER (PARTITION BY ip) <= 20
), pairs AS (
  SELECT DISTINCT a.email AS here, b.email AS there FROM uses AS a JOIN uses AS b USING (ip)
), reachable (email, other) AS (
  SELECT lower(email), lower(email) FROM estadistica
  UNION
  SELECT email, there FROM reachable JOIN pairs ON here = other
)
SELECT email, min(other) AS group_email, count(*) AS group_size FROM reachable GROUP BY email
