-- The typed rows of valid reports that break no limit of the fact table.
WITH raw_rows AS (SELECT * FROM {{scanned_rows}} ANTI JOIN {{check_layout}} USING (file_name))
SELECT * EXCLUDE (times, counters, broken_limits) FROM {{typed_raw_rows}}
WHERE len(broken_limits) = 0
