-- Gold after refreshing touched days equals Gold over the merged Silver.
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
),
new_rows AS (
  SELECT city, country, latitude, longitude, ingested_at, ingestion_date, temperature_c, humidity_pct, wind_speed_kmh, precipitation_mm, pm2_5, pm10, us_aqi FROM transformed t
  WHERE NOT EXISTS (
    SELECT 1 FROM silver_history s
    WHERE s.city IS NOT DISTINCT FROM t.city AND s.ingested_at IS NOT DISTINCT FROM t.ingested_at)
), merged AS (
  SELECT city, country, latitude, longitude, ingested_at, ingestion_date, temperature_c, humidity_pct, wind_speed_kmh, precipitation_mm, pm2_5, pm10, us_aqi FROM silver_history UNION ALL SELECT * FROM new_rows
),
gold AS (
WITH scaled AS (
  SELECT city, country, ingestion_date,
    CASE WHEN isfinite(temperature_c) AND abs(temperature_c) < 1e12 THEN CAST(round(temperature_c * 1000000) AS HUGEINT) END AS t,
    CASE WHEN isfinite(humidity_pct) AND abs(humidity_pct) < 1e12 THEN CAST(round(humidity_pct * 1000000) AS HUGEINT) END AS h,
    CASE WHEN isfinite(wind_speed_kmh) AND abs(wind_speed_kmh) < 1e12 THEN CAST(round(wind_speed_kmh * 1000000) AS HUGEINT) END AS w,
    CASE WHEN isfinite(precipitation_mm) AND abs(precipitation_mm) < 1e12 THEN CAST(round(precipitation_mm * 1000000) AS HUGEINT) END AS p,
    CASE WHEN isfinite(us_aqi) AND abs(us_aqi) < 1e12 THEN CAST(round(us_aqi * 1000000) AS HUGEINT) END AS a
  FROM merged
), agg AS (
  SELECT city, country, ingestion_date,
    sum(t) AS st, count(t) AS nt, max(t) AS xt, min(t) AS mt,
    sum(h) AS sh, count(h) AS nh, sum(w) AS sw, count(w) AS nw,
    sum(p) AS sp, sum(a) AS sa, count(a) AS na, count(*) AS reading_count
  FROM scaled GROUP BY city, country, ingestion_date
), rounded AS (
  SELECT city, country, ingestion_date,
    CAST(sign(st) * ((2 * abs(st) + nt * 100000) // (2 * nt * 100000)) AS DOUBLE) / 10 AS avg_temp_c,
    CAST(sign(xt) * ((2 * abs(xt) + 100000) // 200000) AS DOUBLE) / 10 AS max_temp_c,
    CAST(sign(mt) * ((2 * abs(mt) + 100000) // 200000) AS DOUBLE) / 10 AS min_temp_c,
    CAST(sign(sh) * ((2 * abs(sh) + nh * 100000) // (2 * nh * 100000)) AS DOUBLE) / 10 AS avg_humidity_pct,
    CAST(sign(sw) * ((2 * abs(sw) + nw * 100000) // (2 * nw * 100000)) AS DOUBLE) / 10 AS avg_wind_speed_kmh,
    CAST(sign(sp) * ((2 * abs(sp) + 100000) // 200000) AS DOUBLE) / 10 AS total_precipitation_mm,
    CAST(sign(sa) * ((2 * abs(sa) + na * 1000000) // (2 * na * 1000000)) AS DOUBLE) AS avg_us_aqi,
    reading_count
  FROM agg
)
SELECT *,
  CASE WHEN avg_us_aqi <= 50 THEN 'Good' WHEN avg_us_aqi <= 100 THEN 'Moderate'
       WHEN avg_us_aqi <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN avg_us_aqi <= 200 THEN 'Unhealthy'
       ELSE 'Very Unhealthy' END AS aqi_category,
  (max_temp_c >= 40 OR min_temp_c <= -20 OR avg_wind_speed_kmh >= 60) AS extreme_weather_flag
FROM rounded
)
SELECT * FROM gold
