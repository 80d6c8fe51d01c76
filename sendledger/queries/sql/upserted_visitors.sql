-- The visitor table after the upsert of the report rows, without ids and audit times.
WITH batch (address, first_visit, last_visit, visits, year_visits, month_visits)
  AS {{visitor_summary}}
SELECT * FROM {{merged_visitors}} WHERE length(email) <= 100
