-- Adoption rate per province and item over rows that have a row the month before.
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
)
SELECT c.nomprov, nw.item_id, p.product_name,
       CAST(count(*) AS BIGINT) AS observations,
       CAST(count(*) FILTER (WHERE nw.new = 1) AS BIGINT) AS adoptions,
       count(*) FILTER (WHERE nw.new = 1) / count(*) AS rate
FROM nw JOIN cur c USING (ncodpers, fecha_dato) JOIN products p ON p.item_id = nw.item_id
WHERE nw.has_prev
GROUP BY 1, 2, 3
