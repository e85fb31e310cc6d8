-- Items adopted in the same customer-month: support, confidence and lift.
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
adopted AS (SELECT ncodpers, fecha_dato, item_id FROM nw WHERE new = 1),
n_all AS (SELECT count(*) AS n FROM (SELECT DISTINCT ncodpers, fecha_dato FROM adopted)),
single AS (SELECT item_id, count(*) AS c FROM adopted GROUP BY 1),
pairs AS (
  SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS both_n
  FROM adopted x JOIN adopted y ON x.ncodpers = y.ncodpers AND x.fecha_dato = y.fecha_dato AND x.item_id < y.item_id
  GROUP BY 1, 2
)
SELECT item_a, item_b, CAST(both_n AS BIGINT) AS both, CAST(sa.c AS BIGINT) AS n_a, CAST(sb.c AS BIGINT) AS n_b,
       both_n / n_all.n AS support, both_n / sa.c AS confidence,
       CAST(both_n AS DOUBLE) * n_all.n / (CAST(sa.c AS DOUBLE) * sb.c) AS lift
FROM pairs JOIN single sa ON sa.item_id = item_a JOIN single sb ON sb.item_id = item_b, n_all
