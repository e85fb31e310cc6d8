-- Predictors of the 2015-06-28 adopters of each item.
WITH cur AS (
  SELECT * FROM panel_months
  QUALIFY row_number() OVER (PARTITION BY ncodpers, fecha_dato ORDER BY ingested_at DESC) = 1
),
long AS (
  SELECT ncodpers, fecha_dato, variable, coalesce(value, 0) AS v,
         year(CAST(fecha_dato AS DATE)) * 12 + month(CAST(fecha_dato AS DATE)) AS t
  FROM (SELECT * FROM (SELECT ncodpers, fecha_dato, COLUMNS('ult1$') FROM cur)
        UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('ult1$'))))
),
nw AS (
  SELECT c.ncodpers, c.fecha_dato, CAST(i.item_id AS INTEGER) AS item_id, c.t, c.v, p.v AS prev_v,
         p.ncodpers IS NOT NULL AS has_prev,
         CASE WHEN p.ncodpers IS NULL THEN NULL WHEN c.v = 1 AND p.v = 0 THEN 1 ELSE 0 END AS new
  FROM long c
  JOIN products i ON i.flag_column = c.variable
  LEFT JOIN long p ON p.ncodpers = c.ncodpers AND p.variable = c.variable AND p.t = c.t - 1
),
ad AS (
  SELECT c.*, nw.item_id FROM nw JOIN cur c USING (ncodpers, fecha_dato)
  WHERE nw.new = 1 AND nw.fecha_dato = '2015-06-28'
),
vals AS (
  SELECT item_id, 'sexo' AS column_name, sexo AS value FROM ad
  UNION ALL SELECT item_id, 'segmento', segmento FROM ad
  UNION ALL SELECT item_id, 'tiprel_1mes', tiprel_1mes FROM ad
  UNION ALL SELECT item_id, 'nomprov', nomprov FROM ad
  UNION ALL SELECT item_id, 'age', CAST(CAST(floor(TRY_CAST(trim(age) AS DOUBLE) / 10) * 10 AS BIGINT) AS VARCHAR) FROM ad
  UNION ALL SELECT item_id, 'renta', CAST(CAST(floor(renta / 50000) * 50000 AS BIGINT) AS VARCHAR) FROM ad
)
SELECT item_id, column_name, value, CAST(count(*) AS BIGINT) AS adopters FROM vals GROUP BY 1, 2, 3
