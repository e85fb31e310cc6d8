-- Tenure: missing to the minimum, then negatives to 0.
WITH cur AS (
  SELECT * FROM panel_months
  QUALIFY row_number() OVER (PARTITION BY ncodpers, fecha_dato ORDER BY ingested_at DESC) = 1
),
t AS (SELECT *, TRY_CAST(trim(antiguedad) AS DOUBLE) AS v FROM cur)
SELECT ncodpers, CAST(fecha_dato AS DATE) AS fecha_dato,
       CASE WHEN coalesce(v, (SELECT min(v) FROM t)) < 0 THEN 0.0 ELSE coalesce(v, (SELECT min(v) FROM t)) END AS antiguedad
FROM t
