-- The outlet that each report row belongs in, and why.
SELECT file_name, row_no,
       CASE WHEN over_limit IS NOT NULL THEN 'quarantine'
            WHEN fault IS NOT NULL OR NOT deliverable THEN 'fact_only'
            ELSE 'fact_and_visitor' END AS outlet,
       coalesce(over_limit, fault, CASE WHEN NOT deliverable THEN 'refused_domain' END) AS reason
FROM (
  SELECT *, nullif(array_to_string(list_sort([f.column_name FOR f IN broken_limits]), ','), '')
              AS over_limit
  FROM {{typed_rows}}
)
LEFT JOIN {{check_email_domains}} USING (file_name, row_no)
