-- Per customer: span, products held in the last row, additions and drops between rows.
WITH cur AS (
  SELECT * FROM panel_months
  QUALIFY row_number() OVER (PARTITION BY ncodpers, fecha_dato ORDER BY ingested_at DESC) = 1
),
long AS (
  SELECT * FROM (SELECT ncodpers, fecha_dato, COLUMNS('ult1$') FROM cur)
  UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('ult1$')))
),
ch AS (
  SELECT ncodpers, fecha_dato, coalesce(value, 0) AS v,
         coalesce(value, 0) - lag(coalesce(value, 0)) OVER (PARTITION BY ncodpers, variable ORDER BY fecha_dato) AS d,
         max(fecha_dato) OVER (PARTITION BY ncodpers) AS last_fd
  FROM long
)
SELECT ncodpers,
       CAST(min(fecha_dato) AS DATE) AS first_month,
       CAST(max(fecha_dato) AS DATE) AS last_month,
       CAST(count(DISTINCT fecha_dato) AS INTEGER) AS months,
       CAST(sum(CASE WHEN fecha_dato = last_fd THEN v ELSE 0 END) AS INTEGER) AS products_held,
       CAST(count(*) FILTER (WHERE d = 1) AS INTEGER) AS added,
       CAST(count(*) FILTER (WHERE d = -1) AS INTEGER) AS dropped
FROM ch GROUP BY ncodpers
