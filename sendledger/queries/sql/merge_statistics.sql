WITH winners AS (
  SELECT * FROM {{typed_rows}}
  WHERE len(broken_limits) = 0 AND fecha_envio IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY lower(email), fecha_envio ORDER BY arrived_at DESC, file_name DESC, row_no DESC
  ) = 1
)
SELECT s.id_estadistica AS stored_id, coalesce(s.email, w.email) AS email,
       coalesce(s.fecha_envio, w.fecha_envio) AS fecha_envio,
       if(w.email IS NULL, s.fecha_open, w.fecha_open) AS fecha_open,
       coalesce(w.n_opens, s.n_opens) AS n_opens, coalesce(w.n_clicks, s.n_clicks) AS n_clicks,
       CASE WHEN s.email IS NULL THEN 'inserted' WHEN w.email IS NULL THEN 'kept' ELSE 'updated' END
         AS outcome
FROM estadistica AS s
FULL JOIN winners AS w ON lower(s.email) = lower(w.email) AND s.fecha_envio = w.fecha_envio
