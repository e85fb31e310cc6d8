-- One row per current row and flag column, nulls kept.
WITH cur AS (
  SELECT * FROM panel_months
  QUALIFY row_number() OVER (PARTITION BY ncodpers, fecha_dato ORDER BY ingested_at DESC) = 1
),
long AS (
  SELECT * FROM (SELECT ncodpers, fecha_dato, COLUMNS('ult1$') FROM cur)
  UNPIVOT INCLUDE NULLS (owned FOR flag_column IN (COLUMNS('ult1$')))
)
SELECT l.ncodpers, CAST(l.fecha_dato AS DATE) AS fecha_dato, CAST(p.item_id AS INTEGER) AS item_id,
       l.flag_column, CAST(l.owned AS INTEGER) AS owned
FROM long l JOIN products p USING (flag_column)
