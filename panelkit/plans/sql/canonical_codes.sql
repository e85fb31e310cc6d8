-- Code defaults and one spelling for the customer type.
WITH cur AS (
  SELECT * FROM panel_months
  QUALIFY row_number() OVER (PARTITION BY ncodpers, fecha_dato ORDER BY ingested_at DESC) = 1
)
SELECT ncodpers, CAST(fecha_dato AS DATE) AS fecha_dato,
       CASE coalesce(indrel_1mes, 'P') WHEN '1.0' THEN '1' WHEN '2.0' THEN '2' WHEN '3.0' THEN '3' WHEN '4.0' THEN '4'
            ELSE coalesce(indrel_1mes, 'P') END AS indrel_1mes,
       coalesce(tiprel_1mes, 'A') AS tiprel_1mes, coalesce(indfall, 'N') AS indfall,
       coalesce(ind_nuevo, '1') AS ind_nuevo, coalesce(indrel, 1.0) AS indrel
FROM cur
