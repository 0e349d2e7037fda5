-- Location-days of Gold per (band, flag) pair; the null flag is its own value.
WITH gold AS (
WITH scaled AS (
  SELECT city, country, ingestion_date,
    CASE WHEN isfinite(temperature_c) AND abs(temperature_c) < 1e12 THEN CAST(round(temperature_c * 1000000) AS HUGEINT) END AS t,
    CASE WHEN isfinite(humidity_pct) AND abs(humidity_pct) < 1e12 THEN CAST(round(humidity_pct * 1000000) AS HUGEINT) END AS h,
    CASE WHEN isfinite(wind_speed_kmh) AND abs(wind_speed_kmh) < 1e12 THEN CAST(round(wind_speed_kmh * 1000000) AS HUGEINT) END AS w,
    CASE WHEN isfinite(precipitation_mm) AND abs(precipitation_mm) < 1e12 THEN CAST(round(precipitation_mm * 1000000) AS HUGEINT) END AS p,
    CASE WHEN isfinite(us_aqi) AND abs(us_aqi) < 1e12 THEN CAST(round(us_aqi * 1000000) AS HUGEINT) END AS a
  FROM silver_history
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
SELECT aqi_category, extreme_weather_flag, count(*) AS city_days, count(*) FILTER (WHERE avg_us_aqi IS NULL) AS null_aqi_days
FROM gold GROUP BY aqi_category, extreme_weather_flag
