-- Fate of each landed line on its way into Silver.
WITH kept AS (
  SELECT t.line_id, t.city, t.ingested_at, EXISTS (
    SELECT 1 FROM silver_history s WHERE s.city IS NOT DISTINCT FROM t.city AND s.ingested_at IS NOT DISTINCT FROM t.ingested_at) AS held
  FROM {{silver_transform}} t
)
SELECT f.line_id, f.city, f.ingested_at,
  CASE WHEN json_type(try_cast(b.line AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'unreadable' WHEN f.temperature_c IS NULL THEN 'no_temperature'
    WHEN k.line_id <> f.line_id THEN 'repeat' WHEN k.held THEN 'stored' ELSE 'inserted' END AS fate,
  CASE WHEN f.temperature_c IS NOT NULL THEN k.line_id END AS kept_line_id
FROM {{silver_flatten}} f JOIN bronze_lines b USING (line_id)
LEFT JOIN kept k ON f.temperature_c IS NOT NULL AND coalesce('=' || k.city, '') = coalesce('=' || f.city, '')
  AND coalesce(epoch_us(k.ingested_at), 0) = coalesce(epoch_us(f.ingested_at), 0)
