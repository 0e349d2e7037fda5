-- Landing lines under the landing schema, fields under their raw names.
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
),
raw AS (
  SELECT line_id, city, country, latitude, longitude, stamp AS ingested_at,
    temperature_c AS temperature_2m, humidity_pct AS relative_humidity_2m, wind_speed_kmh AS wind_speed_10m,
    precipitation_mm AS precipitation,
    CASE WHEN json_type(r, '$.weather_raw.current.weather_code') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(r, '$.weather_raw.current.weather_code') AS DOUBLE) END AS weather_code,
    pm2_5, pm10, us_aqi
  FROM fields
)
SELECT * FROM raw
