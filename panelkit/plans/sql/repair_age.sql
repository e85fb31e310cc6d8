-- Age: below 18 to the [18, 30] mean, then above 100 to the [30, 100] mean, then missing to the mean; truncated.
WITH cur AS (
  SELECT * FROM panel_months
  QUALIFY row_number() OVER (PARTITION BY ncodpers, fecha_dato ORDER BY ingested_at DESC) = 1
),
a AS (SELECT *, CASE WHEN isnan(TRY_CAST(trim(age) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(age) AS DOUBLE) END AS v FROM cur),
m1 AS (SELECT avg(v) AS m FROM a WHERE v BETWEEN 18 AND 30),
s2 AS (SELECT a.*, CASE WHEN v < 18 THEN (SELECT m FROM m1) ELSE v END AS v2 FROM a),
m2 AS (SELECT avg(v2) AS m FROM s2 WHERE v2 BETWEEN 30 AND 100),
s3 AS (SELECT s2.*, CASE WHEN v2 > 100 THEN (SELECT m FROM m2) ELSE v2 END AS v3 FROM s2),
m3 AS (SELECT avg(v3) AS m FROM s3)
SELECT ncodpers, CAST(fecha_dato AS DATE) AS fecha_dato, CAST(trunc(coalesce(v3, (SELECT m FROM m3))) AS INTEGER) AS age
FROM s3
