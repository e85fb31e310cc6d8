-- Every (customer, month, flag) whose value differs from the customer's previous row.
WITH cur AS (
  SELECT * FROM panel_months
  QUALIFY row_number() OVER (PARTITION BY ncodpers, fecha_dato ORDER BY ingested_at DESC) = 1
),
months AS (
  SELECT fecha_dato, CAST(row_number() OVER (ORDER BY fecha_dato) AS INTEGER) AS month_id
  FROM (SELECT DISTINCT fecha_dato FROM cur)
),
long AS (
  SELECT * FROM (SELECT ncodpers, fecha_dato, COLUMNS('ult1$') FROM cur)
  UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('ult1$')))
),
ch AS (
  SELECT ncodpers, fecha_dato, variable,
         coalesce(value, 0) - lag(coalesce(value, 0)) OVER (PARTITION BY ncodpers, variable ORDER BY fecha_dato) AS d
  FROM long
)
SELECT ch.ncodpers, CAST(ch.fecha_dato AS DATE) AS fecha_dato, m.month_id,
       CAST(m.month_id + 1 AS INTEGER) AS month_next_id, ch.variable,
       CASE WHEN d = 1 THEN 'Added' ELSE 'Dropped' END AS value
FROM ch JOIN months m USING (fecha_dato)
WHERE d <> 0
