-- The current panel with every predictor repaired by the fitted fill rules.
WITH cur AS (
  SELECT * FROM panel_months
  QUALIFY row_number() OVER (PARTITION BY ncodpers, fecha_dato ORDER BY ingested_at DESC) = 1
),
a AS (SELECT *, CASE WHEN isnan(TRY_CAST(trim(age) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(age) AS DOUBLE) END AS v FROM cur),
m1 AS (SELECT avg(v) AS m FROM a WHERE v BETWEEN 18 AND 30),
s2 AS (SELECT a.*, CASE WHEN v < 18 THEN (SELECT m FROM m1) ELSE v END AS v2 FROM a),
m2 AS (SELECT avg(v2) AS m FROM s2 WHERE v2 BETWEEN 30 AND 100),
s3 AS (SELECT s2.*, CASE WHEN v2 > 100 THEN (SELECT m FROM m2) ELSE v2 END AS v3 FROM s2),
m3 AS (SELECT avg(v3) AS m FROM s3),
tn AS (SELECT min(TRY_CAST(trim(antiguedad) AS DOUBLE)) AS tmin FROM cur),
d AS (SELECT TRY_CAST(fecha_alta AS DATE) AS fa FROM cur),
mid AS (
  SELECT fa AS m FROM (SELECT fa, row_number() OVER (ORDER BY fa NULLS LAST) - 1 AS pos FROM d)
  WHERE pos = (SELECT (count(*) - 1) // 2 FROM d)
),
act AS (SELECT median(ind_actividad_cliente) AS am FROM cur),
r AS (SELECT coalesce(nomprov, 'UNKNOWN') AS nomprov, renta FROM cur),
g AS (SELECT nomprov, median(renta) AS gm FROM r GROUP BY 1),
o AS (SELECT median(coalesce(renta, gm)) AS om FROM r LEFT JOIN g USING (nomprov)),
x AS (
  SELECT cur.*, CASE WHEN pv < 18 THEN (SELECT m FROM m1) ELSE pv END AS xv2
  FROM (SELECT *, CASE WHEN isnan(TRY_CAST(trim(age) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(age) AS DOUBLE) END AS pv FROM cur) cur
)
SELECT ncodpers, CAST(x.fecha_dato AS DATE) AS fecha_dato,
       coalesce(ind_empleado, 'UNKNOWN') AS ind_empleado, coalesce(pais_residencia, 'UNKNOWN') AS pais_residencia,
       coalesce(sexo, 'UNKNOWN') AS sexo,
       CAST(trunc(coalesce(CASE WHEN xv2 > 100 THEN (SELECT m FROM m2) ELSE xv2 END, (SELECT m FROM m3))) AS INTEGER) AS age,
       coalesce(TRY_CAST(fecha_alta AS DATE), (SELECT m FROM mid)) AS fecha_alta,
       coalesce(ind_nuevo, '1') AS ind_nuevo,
       CASE WHEN coalesce(TRY_CAST(trim(antiguedad) AS DOUBLE), (SELECT tmin FROM tn)) < 0 THEN 0.0
            ELSE coalesce(TRY_CAST(trim(antiguedad) AS DOUBLE), (SELECT tmin FROM tn)) END AS antiguedad,
       coalesce(indrel, 1.0) AS indrel, coalesce(ult_fec_cli_1t, 'UNKNOWN') AS ult_fec_cli_1t,
       CASE coalesce(indrel_1mes, 'P') WHEN '1.0' THEN '1' WHEN '2.0' THEN '2' WHEN '3.0' THEN '3' WHEN '4.0' THEN '4'
            ELSE coalesce(indrel_1mes, 'P') END AS indrel_1mes,
       coalesce(tiprel_1mes, 'A') AS tiprel_1mes, coalesce(indresi, 'UNKNOWN') AS indresi,
       coalesce(indext, 'UNKNOWN') AS indext, coalesce(conyuemp, 'UNKNOWN') AS conyuemp,
       coalesce(canal_entrada, 'UNKNOWN') AS canal_entrada, coalesce(indfall, 'N') AS indfall,
       coalesce(x.nomprov, 'UNKNOWN') AS nomprov,
       coalesce(ind_actividad_cliente, (SELECT am FROM act)) AS ind_actividad_cliente,
       coalesce(x.renta, g.gm, (SELECT om FROM o)) AS renta,
       coalesce(segmento, 'UNKNOWN') AS segmento,
       CAST(coalesce(COLUMNS('ult1$'), 0) AS INTEGER), CAST(month(CAST(x.fecha_dato AS DATE)) AS INTEGER) AS month
FROM x LEFT JOIN g ON g.nomprov = coalesce(x.nomprov, 'UNKNOWN')
