SELECT send_month,
       row_number() OVER (
         PARTITION BY send_month ORDER BY count(DISTINCT id_estadistica) DESC, link)
         AS link_rank,
       link, count(DISTINCT id_estadistica) AS fact_count, count(DISTINCT email) AS address_count
FROM (SELECT *, trim(unnest(string_split(links, ',')), ' ') AS link FROM {{dated_facts}})
WHERE link <> ''
GROUP BY send_month, link
QUALIFY link_rank <= 5
