-- Missing values per current-panel column (ingested_at left out).
WITH cur AS (
  SELECT * FROM panel_months
  QUALIFY row_number() OVER (PARTITION BY ncodpers, fecha_dato ORDER BY ingested_at DESC) = 1
),
u AS (
  SELECT * FROM (SELECT COLUMNS(lambda c: c <> 'ingested_at') IS NULL FROM cur)
  UNPIVOT (is_missing FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, CAST(count(*) FILTER (WHERE is_missing) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows
FROM u GROUP BY 1
