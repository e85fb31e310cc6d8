-- 24 ratings per customer of 2015-06-28, null flag as 0.
WITH cur AS (
  SELECT * FROM panel_months
  QUALIFY row_number() OVER (PARTITION BY ncodpers, fecha_dato ORDER BY ingested_at DESC) = 1
),
long AS (
  SELECT l.ncodpers, l.fecha_dato, l.variable, l.value, CAST(p.item_id AS INTEGER) AS item_id
  FROM (SELECT * FROM (SELECT ncodpers, fecha_dato, COLUMNS('ult1$') FROM cur)
        UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('ult1$')))) l
  JOIN products p ON p.flag_column = l.variable
)
SELECT ncodpers, item_id, CAST(coalesce(value, 0) AS INTEGER) AS rating FROM long WHERE fecha_dato = '2015-06-28'
