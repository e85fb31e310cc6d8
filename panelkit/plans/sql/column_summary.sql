-- Count, mean, sample stddev, min and max of the numeric columns on 2015-06-28.
WITH cur AS (
  SELECT * FROM panel_months
  QUALIFY row_number() OVER (PARTITION BY ncodpers, fecha_dato ORDER BY ingested_at DESC) = 1
),
m AS (SELECT ncodpers, indrel, tipodom, cod_prov, ind_actividad_cliente, renta, COLUMNS('ult1$') FROM cur WHERE fecha_dato = '2015-06-28'),
u AS (SELECT * FROM (SELECT CAST(COLUMNS(*) AS DOUBLE) FROM m) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
SELECT column_name, CAST(count(v) AS BIGINT) AS n, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev, min(v) AS min, max(v) AS max
FROM u GROUP BY 1
