-- Per-reading conditions with band and flag (unknown parts false), hottest first.
WITH v AS (
  SELECT city, country,
    CASE WHEN NOT isnan(temperature_c) THEN temperature_c END AS temperature_c,
    CASE WHEN NOT isnan(humidity_pct) THEN humidity_pct END AS humidity_pct,
    CASE WHEN NOT isnan(wind_speed_kmh) THEN wind_speed_kmh END AS wind_speed_kmh,
    CASE WHEN NOT isnan(precipitation_mm) THEN precipitation_mm END AS precipitation_mm,
    CASE WHEN NOT isnan(us_aqi) THEN us_aqi END AS us_aqi
  FROM silver_history
)
SELECT *,
  CASE WHEN us_aqi <= 50 THEN 'Good' WHEN us_aqi <= 100 THEN 'Moderate'
       WHEN us_aqi <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN us_aqi <= 200 THEN 'Unhealthy'
       ELSE 'Very Unhealthy' END AS aqi_category,
  (coalesce(temperature_c >= 40, false) OR coalesce(temperature_c <= -20, false) OR coalesce(wind_speed_kmh >= 60, false))
    AS extreme_weather_flag
FROM v
ORDER BY temperature_c DESC NULLS LAST, city ASC NULLS LAST
