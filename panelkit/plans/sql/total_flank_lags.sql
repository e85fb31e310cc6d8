-- Total adoptions and drops over all items at months t-k, for every current row.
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
pn AS (
  SELECT c.ncodpers, c.t, count(*) FILTER (WHERE p.v = 0 AND c.v = 1) AS P, count(*) FILTER (WHERE p.v = 1 AND c.v = 0) AS N
  FROM long c JOIN long p ON p.ncodpers = c.ncodpers AND p.variable = c.variable AND p.t = c.t - 1
  GROUP BY 1, 2
),
r AS (SELECT DISTINCT ncodpers, fecha_dato, t FROM long)
SELECT r.ncodpers, CAST(r.fecha_dato AS DATE) AS fecha_dato, CAST(l1.P AS INTEGER) AS pos_flanks_lag1, CAST(l2.P AS INTEGER) AS pos_flanks_lag2, CAST(l3.P AS INTEGER) AS pos_flanks_lag3, CAST(l4.P AS INTEGER) AS pos_flanks_lag4, CAST(l5.P AS INTEGER) AS pos_flanks_lag5, CAST(l6.P AS INTEGER) AS pos_flanks_lag6, CAST(l12.P AS INTEGER) AS pos_flanks_lag12, CAST(l1.N AS INTEGER) AS neg_flanks_lag1, CAST(l2.N AS INTEGER) AS neg_flanks_lag2, CAST(l3.N AS INTEGER) AS neg_flanks_lag3, CAST(l4.N AS INTEGER) AS neg_flanks_lag4, CAST(l5.N AS INTEGER) AS neg_flanks_lag5, CAST(l6.N AS INTEGER) AS neg_flanks_lag6, CAST(l12.N AS INTEGER) AS neg_flanks_lag12
FROM r LEFT JOIN pn l1 ON l1.ncodpers = r.ncodpers AND l1.t = r.t - 1 LEFT JOIN pn l2 ON l2.ncodpers = r.ncodpers AND l2.t = r.t - 2 LEFT JOIN pn l3 ON l3.ncodpers = r.ncodpers AND l3.t = r.t - 3 LEFT JOIN pn l4 ON l4.ncodpers = r.ncodpers AND l4.t = r.t - 4 LEFT JOIN pn l5 ON l5.ncodpers = r.ncodpers AND l5.t = r.t - 5 LEFT JOIN pn l6 ON l6.ncodpers = r.ncodpers AND l6.t = r.t - 6 LEFT JOIN pn l12 ON l12.ncodpers = r.ncodpers AND l12.t = r.t - 12
