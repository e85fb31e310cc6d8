-- The typed current panel: latest load per (customer, month), invalid rows left out.
WITH cur AS (
  SELECT * FROM panel_months
  QUALIFY row_number() OVER (PARTITION BY ncodpers, fecha_dato ORDER BY ingested_at DESC) = 1
)
SELECT * REPLACE (CAST(fecha_dato AS DATE) AS fecha_dato, CAST(fecha_alta AS DATE) AS fecha_alta)
FROM cur
WHERE strftime(TRY_STRPTIME(fecha_dato, '%Y-%m-%d'), '%Y-%m-%d') = fecha_dato
  AND (fecha_alta IS NULL OR strftime(TRY_STRPTIME(fecha_alta, '%Y-%m-%d'), '%Y-%m-%d') = fecha_alta)
  AND coalesce(COLUMNS('ult1$'), 0) IN (0, 1)
