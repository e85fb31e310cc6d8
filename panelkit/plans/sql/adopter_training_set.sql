-- Items new at 2015-06-28 against the customer's 2015-05-28 row.
WITH cur AS (
  SELECT * FROM panel_months
  QUALIFY row_number() OVER (PARTITION BY ncodpers, fecha_dato ORDER BY ingested_at DESC) = 1
),
long AS (
  SELECT ncodpers, fecha_dato, variable, coalesce(value, 0) AS v,
         year(CAST(fecha_dato AS DATE)) * 12 + month(CAST(fecha_dato AS DATE)) AS t
  FROM (SELECT * FROM (SELECT ncodpers, fecha_dato, COLUMNS('ult1$') FROM cur)
        UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('ult1$'))))
)
SELECT c.ncodpers, CAST(c.fecha_dato AS DATE) AS fecha_dato, CAST(i.item_id AS INTEGER) AS item_id, i.flag_column
FROM long c JOIN long p ON p.ncodpers = c.ncodpers AND p.variable = c.variable AND p.t = c.t - 1
JOIN products i ON i.flag_column = c.variable
WHERE c.fecha_dato = '2015-06-28' AND c.v = 1 AND p.v = 0
