-- Per snapshot month: delivered rows, pairs, repeats, restated pairs, late rows, first and last load.
WITH loads AS (
  SELECT fecha_dato, ncodpers, ingested_at, count(*) AS n FROM panel_months GROUP BY 1, 2, 3
),
pairs AS (
  SELECT fecha_dato, ncodpers, count(*) AS nloads FROM loads GROUP BY 1, 2
)
SELECT CAST(p.fecha_dato AS DATE) AS fecha_dato,
       CAST((SELECT count(*) FROM panel_months x WHERE x.fecha_dato = p.fecha_dato) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS pairs,
       CAST((SELECT count(*) FROM panel_months x WHERE x.fecha_dato = p.fecha_dato)
            - (SELECT count(*) FROM loads l WHERE l.fecha_dato = p.fecha_dato) AS BIGINT) AS repeats,
       CAST(count(*) FILTER (WHERE nloads >= 2) AS BIGINT) AS restated,
       CAST((SELECT count(*) FROM panel_months x WHERE x.fecha_dato = p.fecha_dato
             AND x.ingested_at > CAST(CAST(x.fecha_dato AS DATE) AS TIMESTAMP) + INTERVAL 7 DAY) AS BIGINT) AS late_rows,
       (SELECT min(ingested_at) FROM panel_months x WHERE x.fecha_dato = p.fecha_dato) AS first_load,
       (SELECT max(ingested_at) FROM panel_months x WHERE x.fecha_dato = p.fecha_dato) AS last_load
FROM pairs p GROUP BY p.fecha_dato
