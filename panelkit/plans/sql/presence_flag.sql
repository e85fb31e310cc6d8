-- Customers with at least one row in both 2015-05-28 and 2015-06-28.
SELECT ncodpers, count(DISTINCT fecha_dato) FILTER (WHERE fecha_dato IN ('2015-05-28', '2015-06-28')) = 2 AS present
FROM panel_months GROUP BY 1
