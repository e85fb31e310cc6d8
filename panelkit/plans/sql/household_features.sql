-- Household size and the other members' rows and products the month before.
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
inc AS (
  SELECT ncodpers, arg_max(renta, fecha_dato) FILTER (WHERE renta IS NOT NULL) AS renta FROM cur GROUP BY 1
),
inc2 AS (SELECT * FROM inc WHERE renta IS NOT NULL),
g AS (SELECT renta, count(*) AS size, min(ncodpers) AS hid FROM inc2 GROUP BY 1 HAVING count(*) BETWEEN 2 AND 9),
hh AS (SELECT ncodpers, hid AS household_id, CAST(size AS INTEGER) AS size FROM inc2 JOIN g USING (renta)),
np AS (SELECT ncodpers, fecha_dato, t, sum(v) AS nprod FROM long GROUP BY 1, 2, 3),
rows AS (SELECT np.*, household_id, size FROM np JOIN hh USING (ncodpers))
SELECT r.ncodpers, CAST(r.fecha_dato AS DATE) AS fecha_dato, r.household_id, r.size,
       CAST(count(o.ncodpers) AS INTEGER) AS others_present, CAST(coalesce(sum(o.nprod), 0) AS INTEGER) AS others_products
FROM rows r LEFT JOIN rows o ON o.household_id = r.household_id AND o.ncodpers <> r.ncodpers AND o.t = r.t - 1
GROUP BY 1, 2, 3, 4
