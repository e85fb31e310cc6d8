-- Value at 2015-06, previous window value and number of changes of four attributes over 2015-01..2015-06.
WITH cur AS (
  SELECT * FROM panel_months
  QUALIFY row_number() OVER (PARTITION BY ncodpers, fecha_dato ORDER BY ingested_at DESC) = 1
),
win AS (
  SELECT ncodpers, year(CAST(fecha_dato AS DATE)) * 12 + month(CAST(fecha_dato AS DATE)) AS t,
         CAST(tiprel_1mes AS VARCHAR) AS tiprel_1mes, CAST(ind_actividad_cliente AS VARCHAR) AS ind_actividad_cliente,
         CAST(segmento AS VARCHAR) AS segmento, CAST(indrel_1mes AS VARCHAR) AS indrel_1mes
  FROM cur
),
w AS (SELECT * FROM win WHERE t BETWEEN 24181 AND 24186 AND ncodpers IN (SELECT ncodpers FROM win WHERE t = 24186)),
u AS (
  SELECT * FROM w UNPIVOT INCLUDE NULLS (value FOR column_name IN (tiprel_1mes, ind_actividad_cliente, segmento, indrel_1mes))
),
l AS (
  SELECT *, lag(value) OVER (PARTITION BY ncodpers, column_name ORDER BY t) AS prev,
         row_number() OVER (PARTITION BY ncodpers, column_name ORDER BY t) AS rn
  FROM u
)
SELECT ncodpers, column_name, max(value) FILTER (WHERE t = 24186) AS current, max(prev) FILTER (WHERE t = 24186) AS previous,
       CAST(count(*) FILTER (WHERE rn > 1 AND value IS DISTINCT FROM prev) AS INTEGER) AS changes
FROM l GROUP BY 1, 2
