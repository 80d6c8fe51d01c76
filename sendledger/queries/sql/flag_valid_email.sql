SELECT file_name, row_no, email, reason IS NULL AS email_valid, reason
FROM (SELECT *, {{email_fault}} AS reason FROM report_rows)
