-- For each refresh that adds a reading to a location-day, Gold over all readings there so far.
WITH readings AS (
  SELECT *, NULL::TIMESTAMPTZ AS hour FROM silver_history
  UNION ALL BY NAME
  SELECT t.* EXCLUDE line_id, time_bucket(INTERVAL 1 HOUR, b.landed_at) AS hour FROM {{silver_transform}} t JOIN bronze_lines b USING (line_id)
  WHERE NOT EXISTS (
    SELECT 1 FROM silver_history s WHERE s.city IS NOT DISTINCT FROM t.city AND s.ingested_at IS NOT DISTINCT FROM t.ingested_at)
), keyed AS (
  SELECT *, coalesce('=' || city, '') || chr(1) || coalesce('=' || country, '') || chr(1) || coalesce(CAST(ingestion_date AS VARCHAR), '') AS day FROM readings
), versions AS (
  SELECT day, hour, lead(hour) OVER (PARTITION BY day ORDER BY hour NULLS FIRST) AS until FROM (SELECT DISTINCT day, hour FROM keyed)
), so_far AS (
  SELECT k.* REPLACE (k.day || chr(1) || coalesce(CAST(epoch_us(v.hour) AS VARCHAR), '') AS city)
  FROM versions v JOIN keyed k ON k.day = v.day AND (k.hour IS NULL OR k.hour <= v.hour)
), gold AS (
  SELECT * FROM {{gold_daily of so_far}}
), named AS (
  SELECT DISTINCT day || chr(1) || coalesce(CAST(epoch_us(hour) AS VARCHAR), '') AS id, k.city AS name, v.hour AS valid_from, v.until AS valid_to
  FROM versions v JOIN (SELECT DISTINCT day, city FROM keyed) k USING (day)
)
SELECT g.* REPLACE (n.name AS city), n.valid_from, n.valid_to FROM gold g JOIN named n ON g.city = n.id
