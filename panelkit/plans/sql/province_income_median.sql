-- Exact median income per province over current customer-months.
WITH cur AS (
  SELECT * FROM panel_months
  QUALIFY row_number() OVER (PARTITION BY ncodpers, fecha_dato ORDER BY ingested_at DESC) = 1
)
SELECT nomprov, CAST(count(renta) AS BIGINT) AS n, median(renta) AS renta_median FROM cur GROUP BY 1
