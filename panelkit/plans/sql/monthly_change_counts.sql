-- Customers adding (0 to 1) and dropping (1 to 0) each flag per month,
-- against each customer's previous row; the first row is no change.
WITH cur AS (
  SELECT * FROM panel_months
  QUALIFY row_number() OVER (PARTITION BY ncodpers, fecha_dato ORDER BY ingested_at DESC) = 1
),
long AS (
  SELECT * FROM (SELECT ncodpers, fecha_dato, COLUMNS('ult1$') FROM cur)
  UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('ult1$')))
),
ch AS (
  SELECT fecha_dato, variable,
         coalesce(value, 0) - lag(coalesce(value, 0)) OVER (PARTITION BY ncodpers, variable ORDER BY fecha_dato) AS d
  FROM long
)
SELECT CAST(fecha_dato AS DATE) AS fecha_dato, variable,
       CAST(count(*) FILTER (WHERE d = 1) AS BIGINT) AS added,
       CAST(count(*) FILTER (WHERE d = -1) AS BIGINT) AS dropped
FROM ch GROUP BY 1, 2
