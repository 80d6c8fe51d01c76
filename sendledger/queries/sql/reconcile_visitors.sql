SELECT coalesce(v.email, f.email) AS email, v.visitas_totales::BIGINT AS stored_visits,
       f.visitas_totales AS fact_visits, f.fecha_primera_visita AS fact_first,
       f.fecha_ultima_visita AS fact_last,
       CASE WHEN v.email IS NULL THEN 'no_visitor'
            WHEN f.email IS NULL THEN 'no_facts'
            WHEN stored_visits > fact_visits THEN 'overcounted'
            WHEN stored_visits < fact_visits THEN 'undercounted'
            WHEN v.fecha_primera_visita IS DISTINCT FROM fact_first
              OR v.fecha_ultima_visita IS DISTINCT FROM fact_last THEN 'dates_differ'
            ELSE 'ok' END AS finding
FROM visitante AS v FULL JOIN {{rebuild_visitors}} AS f ON lower(v.email) = f.email
