-- Roster customers by the month they first appear in the panel.
WITH ids AS (SELECT DISTINCT ncodpers FROM roster_month),
first AS (SELECT ncodpers, min(fecha_dato) AS f FROM panel_months GROUP BY 1),
g AS (SELECT CAST(f AS DATE) AS first_month, count(*) AS customers FROM ids LEFT JOIN first USING (ncodpers) GROUP BY 1)
SELECT first_month, CAST(customers AS BIGINT) AS customers, customers / sum(customers) OVER () AS share FROM g
