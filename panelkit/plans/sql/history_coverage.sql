-- Whether each customer has every calendar month from first appearance to the panel's end.
WITH p AS (SELECT DISTINCT ncodpers, CAST(fecha_dato AS DATE) AS d FROM panel_months),
e AS (SELECT max(d) AS end_d FROM p),
c AS (SELECT ncodpers, min(d) AS first_month, count(*) AS months_present FROM p GROUP BY 1)
SELECT ncodpers, first_month, CAST(months_present AS INTEGER) AS months_present,
       CAST((year(end_d) * 12 + month(end_d)) - (year(first_month) * 12 + month(first_month)) + 1 AS INTEGER) AS expected,
       months_present = (year(end_d) * 12 + month(end_d)) - (year(first_month) * 12 + month(first_month)) + 1 AS complete
FROM c, e
