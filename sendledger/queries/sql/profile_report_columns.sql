WITH frequencies AS (
  SELECT arrived_at::DATE AS arrival_date, column_name,
         CASE WHEN cell NOT IN ('', '-', 'NaN') THEN cell END AS present, count(*) AS n
  FROM report_rows UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (COLUMNS(* EXCLUDE (file_name, row_no, arrived_at))))
  GROUP BY ALL
)
SELECT arrival_date, column_name, sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (present IS NULL), 0)::BIGINT AS missing_count,
       count(present) AS distinct_count, max(length(present)) AS max_length,
       first(present ORDER BY n DESC, present) FILTER (present IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (present IS NOT NULL), 0) AS top_count
FROM frequencies
GROUP BY ALL
