SELECT file_name, column_name,
       list_position({{agreed_header}}, column_name)::BIGINT AS expected_position,
       list_position(header, column_name)::BIGINT AS actual_position,
       file_name NOT IN (SELECT file_name FROM {{check_layout}}) AS layout_valid
FROM (SELECT *, unnest({{agreed_header}}) AS column_name FROM {{report_headers}})
WHERE expected_position <> actual_position
