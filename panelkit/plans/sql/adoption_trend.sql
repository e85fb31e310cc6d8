-- New products per month (all but the earliest) and item, zero-filled, with the month share.
WITH cur AS (
  SELECT * FROM panel_months
  QUALIFY row_number() OVER (PARTITION BY ncodpers, fecha_dato ORDER BY ingested_at DESC) = 1
),
long AS (
  SELECT ncodpers, fecha_dato, variable, coalesce(value, 0) AS v,
         year(CAST(fecha_dato AS DATE)) * 12 + month(CAST(fecha_dato AS DATE)) AS t
  FROM (SELECT * FROM (SELECT ncodpers, fecha_dato, COLUMNS('ult1$') FROM cur)
        UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('ult1$'))))
),
nw AS (
  SELECT c.ncodpers, c.fecha_dato, CAST(i.item_id AS INTEGER) AS item_id, c.t, c.v, p.v AS prev_v,
         p.ncodpers IS NOT NULL AS has_prev,
         CASE WHEN p.ncodpers IS NULL THEN NULL WHEN c.v = 1 AND p.v = 0 THEN 1 ELSE 0 END AS new
  FROM long c
  JOIN products i ON i.flag_column = c.variable
  LEFT JOIN long p ON p.ncodpers = c.ncodpers AND p.variable = c.variable AND p.t = c.t - 1
),
grid AS (
  SELECT m.fecha_dato, CAST(p.item_id AS INTEGER) AS item_id
  FROM (SELECT DISTINCT fecha_dato FROM cur WHERE fecha_dato > (SELECT min(fecha_dato) FROM cur)) m, products p
),
cnt AS (
  SELECT g.fecha_dato, g.item_id, CAST(count(nw.new) FILTER (WHERE nw.new = 1) AS BIGINT) AS adoptions
  FROM grid g LEFT JOIN nw ON nw.fecha_dato = g.fecha_dato AND nw.item_id = g.item_id
  GROUP BY 1, 2
)
SELECT CAST(fecha_dato AS DATE) AS fecha_dato, item_id, adoptions,
       CAST(adoptions AS DOUBLE) / nullif(sum(adoptions) OVER (PARTITION BY fecha_dato), 0) AS share
FROM cnt
