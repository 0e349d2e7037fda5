-- Per landing-schema path: JSON-object lines lacking it, holding null, or holding another kind.
WITH objects AS (
  SELECT try_cast(line AS JSON) AS r FROM bronze_lines WHERE json_type(try_cast(line AS JSON)) = 'OBJECT'
)
  SELECT 'city' AS path, count(*) AS json_lines,
    count(*) FILTER (WHERE json_type(r, '$.city') IS NULL) AS absent,
    count(*) FILTER (WHERE json_type(r, '$.city') = 'NULL') AS null_value,
    count(*) FILTER (WHERE json_type(r, '$.city') <> 'NULL' AND json_type(r, '$.city') NOT IN ('VARCHAR')) AS wrong_type
  FROM objects
UNION ALL
  SELECT 'country' AS path, count(*) AS json_lines,
    count(*) FILTER (WHERE json_type(r, '$.country') IS NULL) AS absent,
    count(*) FILTER (WHERE json_type(r, '$.country') = 'NULL') AS null_value,
    count(*) FILTER (WHERE json_type(r, '$.country') <> 'NULL' AND json_type(r, '$.country') NOT IN ('VARCHAR')) AS wrong_type
  FROM objects
UNION ALL
  SELECT 'latitude' AS path, count(*) AS json_lines,
    count(*) FILTER (WHERE json_type(r, '$.latitude') IS NULL) AS absent,
    count(*) FILTER (WHERE json_type(r, '$.latitude') = 'NULL') AS null_value,
    count(*) FILTER (WHERE json_type(r, '$.latitude') <> 'NULL' AND json_type(r, '$.latitude') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')) AS wrong_type
  FROM objects
UNION ALL
  SELECT 'longitude' AS path, count(*) AS json_lines,
    count(*) FILTER (WHERE json_type(r, '$.longitude') IS NULL) AS absent,
    count(*) FILTER (WHERE json_type(r, '$.longitude') = 'NULL') AS null_value,
    count(*) FILTER (WHERE json_type(r, '$.longitude') <> 'NULL' AND json_type(r, '$.longitude') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')) AS wrong_type
  FROM objects
UNION ALL
  SELECT 'ingested_at' AS path, count(*) AS json_lines,
    count(*) FILTER (WHERE json_type(r, '$.ingested_at') IS NULL) AS absent,
    count(*) FILTER (WHERE json_type(r, '$.ingested_at') = 'NULL') AS null_value,
    count(*) FILTER (WHERE json_type(r, '$.ingested_at') <> 'NULL' AND json_type(r, '$.ingested_at') NOT IN ('VARCHAR')) AS wrong_type
  FROM objects
UNION ALL
  SELECT 'weather_raw.current.temperature_2m' AS path, count(*) AS json_lines,
    count(*) FILTER (WHERE json_type(r, '$.weather_raw.current.temperature_2m') IS NULL) AS absent,
    count(*) FILTER (WHERE json_type(r, '$.weather_raw.current.temperature_2m') = 'NULL') AS null_value,
    count(*) FILTER (WHERE json_type(r, '$.weather_raw.current.temperature_2m') <> 'NULL' AND json_type(r, '$.weather_raw.current.temperature_2m') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')) AS wrong_type
  FROM objects
UNION ALL
  SELECT 'weather_raw.current.relative_humidity_2m' AS path, count(*) AS json_lines,
    count(*) FILTER (WHERE json_type(r, '$.weather_raw.current.relative_humidity_2m') IS NULL) AS absent,
    count(*) FILTER (WHERE json_type(r, '$.weather_raw.current.relative_humidity_2m') = 'NULL') AS null_value,
    count(*) FILTER (WHERE json_type(r, '$.weather_raw.current.relative_humidity_2m') <> 'NULL' AND json_type(r, '$.weather_raw.current.relative_humidity_2m') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')) AS wrong_type
  FROM objects
UNION ALL
  SELECT 'weather_raw.current.wind_speed_10m' AS path, count(*) AS json_lines,
    count(*) FILTER (WHERE json_type(r, '$.weather_raw.current.wind_speed_10m') IS NULL) AS absent,
    count(*) FILTER (WHERE json_type(r, '$.weather_raw.current.wind_speed_10m') = 'NULL') AS null_value,
    count(*) FILTER (WHERE json_type(r, '$.weather_raw.current.wind_speed_10m') <> 'NULL' AND json_type(r, '$.weather_raw.current.wind_speed_10m') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')) AS wrong_type
  FROM objects
UNION ALL
  SELECT 'weather_raw.current.precipitation' AS path, count(*) AS json_lines,
    count(*) FILTER (WHERE json_type(r, '$.weather_raw.current.precipitation') IS NULL) AS absent,
    count(*) FILTER (WHERE json_type(r, '$.weather_raw.current.precipitation') = 'NULL') AS null_value,
    count(*) FILTER (WHERE json_type(r, '$.weather_raw.current.precipitation') <> 'NULL' AND json_type(r, '$.weather_raw.current.precipitation') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')) AS wrong_type
  FROM objects
UNION ALL
  SELECT 'weather_raw.current.weather_code' AS path, count(*) AS json_lines,
    count(*) FILTER (WHERE json_type(r, '$.weather_raw.current.weather_code') IS NULL) AS absent,
    count(*) FILTER (WHERE json_type(r, '$.weather_raw.current.weather_code') = 'NULL') AS null_value,
    count(*) FILTER (WHERE json_type(r, '$.weather_raw.current.weather_code') <> 'NULL' AND json_type(r, '$.weather_raw.current.weather_code') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')) AS wrong_type
  FROM objects
UNION ALL
  SELECT 'air_quality_raw.current.pm2_5' AS path, count(*) AS json_lines,
    count(*) FILTER (WHERE json_type(r, '$.air_quality_raw.current.pm2_5') IS NULL) AS absent,
    count(*) FILTER (WHERE json_type(r, '$.air_quality_raw.current.pm2_5') = 'NULL') AS null_value,
    count(*) FILTER (WHERE json_type(r, '$.air_quality_raw.current.pm2_5') <> 'NULL' AND json_type(r, '$.air_quality_raw.current.pm2_5') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')) AS wrong_type
  FROM objects
UNION ALL
  SELECT 'air_quality_raw.current.pm10' AS path, count(*) AS json_lines,
    count(*) FILTER (WHERE json_type(r, '$.air_quality_raw.current.pm10') IS NULL) AS absent,
    count(*) FILTER (WHERE json_type(r, '$.air_quality_raw.current.pm10') = 'NULL') AS null_value,
    count(*) FILTER (WHERE json_type(r, '$.air_quality_raw.current.pm10') <> 'NULL' AND json_type(r, '$.air_quality_raw.current.pm10') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')) AS wrong_type
  FROM objects
UNION ALL
  SELECT 'air_quality_raw.current.us_aqi' AS path, count(*) AS json_lines,
    count(*) FILTER (WHERE json_type(r, '$.air_quality_raw.current.us_aqi') IS NULL) AS absent,
    count(*) FILTER (WHERE json_type(r, '$.air_quality_raw.current.us_aqi') = 'NULL') AS null_value,
    count(*) FILTER (WHERE json_type(r, '$.air_quality_raw.current.us_aqi') <> 'NULL' AND json_type(r, '$.air_quality_raw.current.us_aqi') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')) AS wrong_type
  FROM objects
