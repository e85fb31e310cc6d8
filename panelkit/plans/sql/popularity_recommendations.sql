-- Roster customers' unowned items by popularity, as space-separated flag names.
WITH cur AS (
  SELECT * FROM panel_months
  QUALIFY row_number() OVER (PARTITION BY ncodpers, fecha_dato ORDER BY ingested_at DESC) = 1
),
long AS (
  SELECT l.ncodpers, l.fecha_dato, l.variable, l.value, CAST(p.item_id AS INTEGER) AS item_id
  FROM (SELECT * FROM (SELECT ncodpers, fecha_dato, COLUMNS('ult1$') FROM cur)
        UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('ult1$')))) l
  JOIN products p ON p.flag_column = l.variable
),
pop AS (SELECT item_id, CAST(count(*) FILTER (WHERE value = 1) AS DOUBLE) AS score FROM long WHERE fecha_dato = '2016-05-28' GROUP BY 1),
c AS (SELECT l.ncodpers, l.item_id, l.variable, pop.score FROM long l JOIN pop USING (item_id) WHERE l.fecha_dato = '2016-05-28' AND l.value = 0),
lines AS (SELECT ncodpers, string_agg(variable, ' ' ORDER BY score DESC, item_id) AS s FROM c GROUP BY 1)
SELECT r.ncodpers, coalesce(lines.s, '') AS added_products
FROM (SELECT DISTINCT ncodpers FROM roster_month) r LEFT JOIN lines USING (ncodpers)
