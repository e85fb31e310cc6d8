-- Flags whose value a later load of the same customer-month changed.
WITH loads AS (SELECT DISTINCT ON (ncodpers, fecha_dato, ingested_at) * FROM panel_months),
long AS (
  SELECT * FROM (SELECT ncodpers, fecha_dato, ingested_at, COLUMNS('ult1$') FROM loads)
  UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('ult1$')))
),
ch AS (
  SELECT *, lag(value) OVER (PARTITION BY ncodpers, fecha_dato, variable ORDER BY ingested_at) AS old_value,
         row_number() OVER (PARTITION BY ncodpers, fecha_dato, variable ORDER BY ingested_at) AS k
  FROM long
)
SELECT ncodpers, CAST(fecha_dato AS DATE) AS fecha_dato, ingested_at, variable,
       CAST(old_value AS INTEGER) AS old_value, CAST(value AS INTEGER) AS new_value
FROM ch WHERE k > 1 AND old_value IS DISTINCT FROM value
