-- RMSE of 2016-05-28 ratings predicted by each item's ownership share on 2015-06-28.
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
p AS (SELECT item_id, avg(coalesce(value, 0)) AS share FROM long WHERE fecha_dato = '2015-06-28' GROUP BY 1)
SELECT sqrt(avg(power(coalesce(value, 0) - share, 2))) AS rmse, CAST(count(*) AS BIGINT) AS n
FROM long JOIN p USING (item_id) WHERE fecha_dato = '2016-05-28'
