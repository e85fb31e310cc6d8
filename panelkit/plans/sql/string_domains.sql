-- Value counts of the text columns that have at least one missing value.
WITH cur AS (
  SELECT * FROM panel_months
  QUALIFY row_number() OVER (PARTITION BY ncodpers, fecha_dato ORDER BY ingested_at DESC) = 1
),
u AS (
  SELECT * FROM (SELECT COLUMNS(lambda c: c IN ('fecha_dato', 'ind_empleado', 'pais_residencia', 'sexo', 'age', 'fecha_alta',
        'ind_nuevo', 'antiguedad', 'ult_fec_cli_1t', 'indrel_1mes', 'tiprel_1mes', 'indresi', 'indext', 'conyuemp',
        'canal_entrada', 'indfall', 'nomprov', 'segmento')) FROM cur)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
c AS (SELECT column_name, value, count(*) AS rows FROM u GROUP BY 1, 2)
SELECT column_name, value, CAST(rows AS BIGINT) AS rows FROM c
WHERE column_name IN (SELECT column_name FROM c WHERE value IS NULL)
