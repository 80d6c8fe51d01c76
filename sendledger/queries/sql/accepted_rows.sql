SELECT * EXCLUDE (arrived_at) FROM {{scanned_rows}} ANTI JOIN {{check_layout}} USING (file_name)
