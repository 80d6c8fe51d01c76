SELECT file_name, row_no, finding.column_name, finding.broken_rule, finding.bad_value
FROM (SELECT file_name, row_no, unnest({{broken_limits}}) AS finding FROM report_rows)
