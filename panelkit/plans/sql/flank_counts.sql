-- Adoptions and drops per customer and item in 2015-01..2015-06, flags of 2015-06-28 hidden.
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
win AS (SELECT * FROM long WHERE t BETWEEN 24181 AND 24186),
tgt AS (SELECT DISTINCT ncodpers FROM win WHERE t = 24186),
fl AS (
  SELECT c.ncodpers, CAST(i.item_id AS INTEGER) AS item_id, c.t AS s,
         (p.v = 0 AND c.v = 1) AS pos, (p.v = 1 AND c.v = 0) AS neg
  FROM win c JOIN win p ON p.ncodpers = c.ncodpers AND p.variable = c.variable AND p.t = c.t - 1
  JOIN products i ON i.flag_column = c.variable
  WHERE c.t < 24186
),
grid AS (SELECT ncodpers, CAST(item_id AS INTEGER) AS item_id FROM tgt, products)
SELECT g.ncodpers, g.item_id,
       CAST(count(*) FILTER (WHERE fl.pos) AS INTEGER) AS pos_count,
       CAST(count(*) FILTER (WHERE fl.neg) AS INTEGER) AS neg_count
FROM grid g LEFT JOIN fl USING (ncodpers, item_id)
GROUP BY 1, 2
