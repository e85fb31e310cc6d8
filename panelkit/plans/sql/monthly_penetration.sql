-- Share of current rows owning each product per month.
WITH cur AS (
  SELECT * FROM panel_months
  QUALIFY row_number() OVER (PARTITION BY ncodpers, fecha_dato ORDER BY ingested_at DESC) = 1
),
long AS (
  SELECT * FROM (SELECT ncodpers, fecha_dato, COLUMNS('ult1$') FROM cur)
  UNPIVOT INCLUDE NULLS (owned FOR flag_column IN (COLUMNS('ult1$')))
)
SELECT CAST(fecha_dato AS DATE) AS fecha_dato, CAST(p.item_id AS INTEGER) AS item_id, p.product_name, p.family,
       CAST(count(*) AS BIGINT) AS customers, CAST(count(*) FILTER (WHERE owned = 1) AS BIGINT) AS owners,
       count(*) FILTER (WHERE owned = 1) / count(*) AS share
FROM long JOIN products p USING (flag_column)
GROUP BY 1, 2, 3, 4
