SELECT table_name, row_id, created_at,
       (SELECT b.id_bitacora FROM bitacora AS b WHERE b.created_at > w.created_at
        ORDER BY b.created_at, b.id_bitacora LIMIT 1) AS next_run_id
FROM {{written_rows}} AS w
WHERE id_bitacora IS NULL
