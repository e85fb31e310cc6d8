-- Share of adoptions still held k months later, while the customer has a row in every month since.
WITH RECURSIVE cur AS (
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
risk AS (
  SELECT c.ncodpers, c.item_id, c.t, 0 AS month_held, c.v
  FROM long c JOIN long p ON p.ncodpers = c.ncodpers AND p.item_id = c.item_id AND p.t = c.t - 1
  WHERE c.v = 1 AND p.v = 0
  UNION ALL
  SELECT r.ncodpers, r.item_id, n.t, r.month_held + 1, n.v
  FROM risk r JOIN long n ON n.ncodpers = r.ncodpers AND n.item_id = r.item_id AND n.t = r.t + 1
  WHERE r.v = 1
),
counts AS (
  SELECT item_id, CAST(month_held AS INTEGER) AS month_held, count(*) AS at_risk, count(*) FILTER (v = 0) AS dropped
  FROM risk WHERE month_held > 0 GROUP BY ALL
)
SELECT *, product(1 - dropped / at_risk) OVER (PARTITION BY item_id ORDER BY month_held) AS retained FROM counts
