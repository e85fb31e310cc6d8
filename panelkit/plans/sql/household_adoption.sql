-- Adoption rate per product of household members without it, by whether another member had it the month before.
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
inc AS (
  SELECT ncodpers, arg_max(renta, fecha_dato) FILTER (WHERE renta IS NOT NULL) AS renta FROM cur GROUP BY 1
),
hh AS (
  SELECT ncodpers, renta AS household FROM inc WHERE renta IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY renta) BETWEEN 2 AND 9
),
member AS MATERIALIZED (SELECT household, long.* FROM long JOIN hh USING (ncodpers)),
cases AS (
  SELECT c.item_id, c.ncodpers, c.t, c.v, max(o.v) = 1 AS other_owned
  FROM member c
  JOIN member p ON p.ncodpers = c.ncodpers AND p.item_id = c.item_id AND p.t = c.t - 1 AND p.v = 0
  JOIN member o ON o.household = c.household AND o.item_id = c.item_id AND o.t = c.t - 1 AND o.ncodpers <> c.ncodpers
  GROUP BY ALL
)
SELECT item_id, other_owned, count(*) AS cases, CAST(sum(v) AS BIGINT) AS adoptions, avg(v) AS rate
FROM cases GROUP BY ALL
