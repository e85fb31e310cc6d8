-- Missing join dates take the date at position floor((n-1)/2) of all rows sorted by date, missing last.
WITH cur AS (
  SELECT * FROM panel_months
  QUALIFY row_number() OVER (PARTITION BY ncodpers, fecha_dato ORDER BY ingested_at DESC) = 1
),
d AS (SELECT ncodpers, fecha_dato, TRY_CAST(fecha_alta AS DATE) AS fa FROM cur),
mid AS (
  SELECT fa AS m FROM (SELECT fa, row_number() OVER (ORDER BY fa NULLS LAST) - 1 AS pos FROM d)
  WHERE pos = (SELECT (count(*) - 1) // 2 FROM d)
)
SELECT ncodpers, CAST(fecha_dato AS DATE) AS fecha_dato, coalesce(fa, (SELECT m FROM mid)) AS fecha_alta FROM d
