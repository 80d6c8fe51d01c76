SELECT id_bitacora, created_at AS ended_at,
       created_at - to_seconds(
         if(isfinite(processing_time) AND processing_time > 0, ceil(processing_time), 0)
       ) AS started_at
FROM bitacora
