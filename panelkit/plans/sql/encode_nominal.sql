-- Channel, province and country codes fitted on the current panel, applied to panel and roster rows.
WITH cur AS (
  SELECT * FROM panel_months
  QUALIFY row_number() OVER (PARTITION BY ncodpers, fecha_dato ORDER BY ingested_at DESC) = 1
),
vals AS (
  SELECT DISTINCT 'canal_entrada' AS col, canal_entrada AS value FROM cur WHERE canal_entrada IS NOT NULL
  UNION ALL SELECT DISTINCT 'nomprov', nomprov FROM cur WHERE nomprov IS NOT NULL
  UNION ALL SELECT DISTINCT 'pais_residencia', pais_residencia FROM cur WHERE pais_residencia IS NOT NULL
),
dict AS (SELECT col, value, CAST(row_number() OVER (PARTITION BY col ORDER BY value) - 1 AS INTEGER) AS code FROM vals),
sz AS (SELECT col, CAST(count(*) AS INTEGER) AS n FROM dict GROUP BY 1),
r AS (
  SELECT ncodpers, fecha_dato, canal_entrada, nomprov, pais_residencia FROM cur
  UNION ALL SELECT ncodpers, fecha_dato, canal_entrada, nomprov, pais_residencia FROM roster_month
)
SELECT r.ncodpers, CAST(r.fecha_dato AS DATE) AS fecha_dato,
       coalesce(a.code, (SELECT n FROM sz WHERE col = 'canal_entrada')) AS canal_entrada_code,
       coalesce(b.code, (SELECT n FROM sz WHERE col = 'nomprov')) AS nomprov_code,
       coalesce(c.code, (SELECT n FROM sz WHERE col = 'pais_residencia')) AS pais_residencia_code
FROM r
LEFT JOIN dict a ON a.col = 'canal_entrada' AND a.value = r.canal_entrada
LEFT JOIN dict b ON b.col = 'nomprov' AND b.value = r.nomprov
LEFT JOIN dict c ON c.col = 'pais_residencia' AND c.value = r.pais_residencia
