-- Income: province median, then the median of the province-filled income.
WITH cur AS (
  SELECT * FROM panel_months
  QUALIFY row_number() OVER (PARTITION BY ncodpers, fecha_dato ORDER BY ingested_at DESC) = 1
),
r AS (SELECT ncodpers, fecha_dato, coalesce(nomprov, 'UNKNOWN') AS nomprov, renta FROM cur),
g AS (SELECT nomprov, median(renta) AS gm FROM r GROUP BY 1),
f AS (SELECT r.*, coalesce(renta, gm) AS r1 FROM r LEFT JOIN g USING (nomprov)),
o AS (SELECT median(r1) AS om FROM f)
SELECT ncodpers, CAST(fecha_dato AS DATE) AS fecha_dato, nomprov, coalesce(r1, om) AS renta, renta IS NULL AS imputed
FROM f, o
