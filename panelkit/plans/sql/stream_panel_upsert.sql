-- The latest load of every (customer, month), snapshot date typed.
SELECT * REPLACE (CAST(fecha_dato AS DATE) AS fecha_dato) FROM panel_months
QUALIFY row_number() OVER (PARTITION BY ncodpers, fecha_dato ORDER BY ingested_at DESC) = 1
