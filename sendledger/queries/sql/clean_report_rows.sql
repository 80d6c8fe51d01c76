SELECT * EXCLUDE (arrived_at, fault, broken_limits) FROM {{typed_rows}}
