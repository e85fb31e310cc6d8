-- Mean of 1 / position of each month's new products in the order of an earlier month's new products.
WITH cur AS (
  SELECT * FROM panel_months
  QUALIFY row_number() OVER (PARTITION BY ncodpers, fecha_dato ORDER BY ingested_at DESC) = 1
),
long AS (
  SELECT ncodpers, CAST(fecha_dato AS DATE) AS fecha_dato, CAST(i.item_id AS INTEGER) AS item_id, coalesce(value, 0) AS v,
         year(CAST(fecha_dato AS DATE)) * 12 + month(CAST(fecha_dato AS DATE)) AS t
  FROM (SELECT * FROM (SELECT ncodpers, fecha_dato, COLUMNS('ult1$') FROM cur)
        UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('ult1$'))))
  JOIN products i ON i.flag_column = variable
),
new AS (
  SELECT c.ncodpers, c.fecha_dato, c.t, c.item_id
  FROM long c JOIN long p ON p.ncodpers = c.ncodpers AND p.item_id = c.item_id AND p.t = c.t - 1
  WHERE c.v = 1 AND p.v = 0
),
months AS (SELECT DISTINCT fecha_dato FROM new),
counts AS (
  SELECT m.fecha_dato AS train_month, CAST(i.item_id AS INTEGER) AS item_id, count(n.ncodpers) AS adopters
  FROM months m CROSS JOIN products i LEFT JOIN new n ON n.fecha_dato = m.fecha_dato AND n.item_id = i.item_id
  GROUP BY 1, 2
),
ranked AS (
  SELECT train_month, item_id, row_number() OVER (PARTITION BY train_month ORDER BY adopters DESC, item_id) AS place FROM counts
),
placed AS (
  SELECT o.train_month, n.fecha_dato AS target_month, n.ncodpers, n.item_id, count(*) AS position
  FROM new n
  JOIN ranked o ON o.item_id = n.item_id AND o.train_month < n.fecha_dato
  JOIN ranked b ON b.train_month = o.train_month AND b.place <= o.place
  JOIN long p ON p.ncodpers = n.ncodpers AND p.t = n.t - 1 AND p.item_id = b.item_id AND p.v = 0
  GROUP BY ALL
)
SELECT train_month, target_month, count(*) AS adoptions, avg(1 / position) AS mean_reciprocal_rank
FROM placed GROUP BY ALL
