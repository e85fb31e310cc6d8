-- P(b adopted at t | a owned and b not owned at t-1), over rows with a row at t-1.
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
)
SELECT a.item_id AS item_a, b.item_id AS item_b,
       CAST(count(*) AS BIGINT) AS eligible,
       CAST(count(*) FILTER (WHERE b.v = 1) AS BIGINT) AS adopted,
       count(*) FILTER (WHERE b.v = 1) / count(*) AS probability
FROM nw a JOIN nw b ON a.ncodpers = b.ncodpers AND a.fecha_dato = b.fecha_dato AND a.item_id <> b.item_id
WHERE a.has_prev AND a.prev_v = 1 AND b.prev_v = 0
GROUP BY 1, 2
