-- Per city: newest reading and its age at 2026-01-01T00:00:00Z.
WITH parsed AS (
  SELECT line_id, landed_at, line,
    CASE WHEN json_type(try_cast(line AS JSON)) = 'OBJECT' THEN try_cast(line AS JSON) END AS r
  FROM bronze_lines
), fields AS (
  SELECT line_id, landed_at, line, r,
    CASE WHEN json_type(r, '$.city') = 'VARCHAR' THEN json_extract_string(r, '$.city') END AS city,
    CASE WHEN json_type(r, '$.country') = 'VARCHAR' THEN json_extract_string(r, '$.country') END AS country,
    CASE WHEN json_type(r, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(r, '$.latitude') AS DOUBLE) END AS latitude,
    CASE WHEN json_type(r, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(r, '$.longitude') AS DOUBLE) END AS longitude,
    CASE WHEN json_type(r, '$.ingested_at') = 'VARCHAR' THEN json_extract_string(r, '$.ingested_at') END AS stamp,
    CASE WHEN json_type(r, '$.weather_raw.current.temperature_2m') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(r, '$.weather_raw.current.temperature_2m') AS DOUBLE) END AS temperature_c,
    CASE WHEN json_type(r, '$.weather_raw.current.relative_humidity_2m') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(r, '$.weather_raw.current.relative_humidity_2m') AS DOUBLE) END AS humidity_pct,
    CASE WHEN json_type(r, '$.weather_raw.current.wind_speed_10m') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(r, '$.weather_raw.current.wind_speed_10m') AS DOUBLE) END AS wind_speed_kmh,
    CASE WHEN json_type(r, '$.weather_raw.current.precipitation') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(r, '$.weather_raw.current.precipitation') AS DOUBLE) END AS precipitation_mm,
    CASE WHEN json_type(r, '$.air_quality_raw.current.pm2_5') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(r, '$.air_quality_raw.current.pm2_5') AS DOUBLE) END AS pm2_5,
    CASE WHEN json_type(r, '$.air_quality_raw.current.pm10') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(r, '$.air_quality_raw.current.pm10') AS DOUBLE) END AS pm10,
    CASE WHEN json_type(r, '$.air_quality_raw.current.us_aqi') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(r, '$.air_quality_raw.current.us_aqi') AS DOUBLE) END AS us_aqi
  FROM parsed
), flat AS (
  SELECT line_id, landed_at, city, country, latitude, longitude,
    CASE WHEN regexp_full_match(stamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
      THEN try_cast(CASE WHEN regexp_matches(stamp, '(Z|[+-]\d{2}:\d{2})$') THEN stamp ELSE stamp || 'Z' END AS TIMESTAMPTZ) END AS ingested_at,
    stamp,
    temperature_c, humidity_pct, wind_speed_kmh, precipitation_mm, pm2_5, pm10, us_aqi
  FROM fields
), silver_flat AS (
  SELECT line_id, landed_at, city, country, latitude, longitude, ingested_at,
    CASE WHEN ingested_at IS NOT NULL THEN CAST(left(stamp, 10) AS DATE) END AS ingestion_date,
    temperature_c, humidity_pct, wind_speed_kmh, precipitation_mm, pm2_5, pm10, us_aqi
  FROM flat
), clean AS (
  SELECT * FROM silver_flat WHERE temperature_c IS NOT NULL
), transformed AS (
  SELECT * EXCLUDE (rn, landed_at) FROM (
    SELECT *, row_number() OVER (PARTITION BY city, ingested_at ORDER BY landed_at, line_id) AS rn FROM clean
  ) WHERE rn = 1
), per_city AS (
  SELECT city, max(ingested_at) AS newest FROM transformed WHERE city IS NOT NULL GROUP BY city
)
SELECT city, newest,
  CAST(epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(newest) AS DOUBLE) / 60000000 AS age_minutes,
  coalesce(CAST(epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(newest) AS DOUBLE) / 60000000 > 180, true) AS stale
FROM per_city
