-- One row per reading key of those that break no completeness or range rule: stored ones first.
WITH rules AS (
  SELECT check_name, column_name, low, high FROM check_rules
  WHERE rule_set = 'silver_default' AND check_name IN ('completeness', 'value_ranges')
), rows AS (
  SELECT row_number() OVER () AS id, * FROM (
    SELECT *, NULL AS landed_at, NULL AS line_id FROM silver_history
    UNION ALL BY NAME SELECT * FROM {{silver_clean}}
  )
), fields AS (
  UNPIVOT (SELECT id, coalesce(CAST(COLUMNS(* EXCLUDE (id, landed_at, line_id)) AS VARCHAR), '<null>') FROM rows)
  ON COLUMNS(* EXCLUDE id) INTO NAME column_name VALUE held
), bad AS (
  SELECT DISTINCT id FROM fields JOIN rules USING (column_name)
  WHERE CASE check_name
    WHEN 'completeness' THEN held IN ('<null>', 'nan')
    ELSE held <> 'nan' AND (try_cast(held AS DOUBLE) < low OR try_cast(held AS DOUBLE) > high) END
)
SELECT * EXCLUDE (id, landed_at, line_id) FROM rows ANTI JOIN bad USING (id)
QUALIFY row_number() OVER (PARTITION BY city, ingested_at ORDER BY line_id IS NOT NULL, landed_at, line_id,
  country NULLS LAST, latitude NULLS LAST, longitude NULLS LAST, ingestion_date NULLS LAST, temperature_c NULLS LAST, humidity_pct NULLS LAST,
  wind_speed_kmh NULLS LAST, precipitation_mm NULLS LAST, pm2_5 NULLS LAST, pm10 NULLS LAST, us_aqi NULLS LAST) = 1
