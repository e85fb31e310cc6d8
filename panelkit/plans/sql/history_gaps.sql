-- Calendar months with no row strictly inside each customer's history, as the 28th.
WITH p AS (SELECT DISTINCT ncodpers, year(CAST(fecha_dato AS DATE)) * 12 + month(CAST(fecha_dato AS DATE)) AS t FROM panel_months),
b AS (SELECT ncodpers, min(t) AS lo, max(t) AS hi FROM p GROUP BY 1),
s AS (SELECT ncodpers, unnest(range(lo + 1, hi)) AS t FROM b WHERE hi - lo >= 2)
SELECT ncodpers, make_date(CAST((t - 1) // 12 AS INTEGER), CAST((t - 1) % 12 + 1 AS INTEGER), 28) AS missing_month
FROM s ANTI JOIN p USING (ncodpers, t)
