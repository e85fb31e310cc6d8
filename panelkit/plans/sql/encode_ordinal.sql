-- Segment and customer type as manual ordered codes.
WITH cur AS (
  SELECT * FROM panel_months
  QUALIFY row_number() OVER (PARTITION BY ncodpers, fecha_dato ORDER BY ingested_at DESC) = 1
)
SELECT ncodpers, CAST(fecha_dato AS DATE) AS fecha_dato,
       CAST(CASE trim(segmento) WHEN '01 - PRIORITY' THEN 1 WHEN '02 - INDIVIDUAL' THEN 2 WHEN '03 - GRADUATE' THEN 3 END AS INTEGER) AS segmento_code,
       CAST(CASE trim(indrel_1mes) WHEN '1' THEN 1 WHEN '1.0' THEN 1 WHEN '2' THEN 2 WHEN '2.0' THEN 2
            WHEN '3' THEN 3 WHEN '3.0' THEN 3 WHEN '4' THEN 4 WHEN '4.0' THEN 4 WHEN 'P' THEN 5 END AS INTEGER) AS indrel_1mes_code
FROM cur
