WITH raw_rows AS (SELECT * FROM report_rows)
SELECT * EXCLUDE (times, counters) FROM {{typed_raw_rows}}
