-- Observed snapshot months numbered from 1.
SELECT CAST(fecha_dato AS DATE) AS fecha_dato,
       CAST(row_number() OVER (ORDER BY fecha_dato) AS INTEGER) AS month_id,
       CAST(row_number() OVER (ORDER BY fecha_dato) + 1 AS INTEGER) AS month_next_id
FROM (SELECT DISTINCT fecha_dato FROM panel_months)
