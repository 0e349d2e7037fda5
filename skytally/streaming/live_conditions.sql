-- The reading with the latest time per city, of the copies that the transform keeps.
SELECT *
FROM (
  SELECT city, country, ingested_at,
    nullif(temperature_c, 'nan') AS temperature_c, nullif(humidity_pct, 'nan') AS humidity_pct, nullif(wind_speed_kmh, 'nan') AS wind_speed_kmh,
    nullif(precipitation_mm, 'nan') AS precipitation_mm, nullif(us_aqi, 'nan') AS us_aqi,
    CASE WHEN nullif(us_aqi, 'nan') <= 50 THEN 'Good' WHEN nullif(us_aqi, 'nan') <= 100 THEN 'Moderate'
      WHEN nullif(us_aqi, 'nan') <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN nullif(us_aqi, 'nan') <= 200 THEN 'Unhealthy' ELSE 'Very Unhealthy' END AS aqi_category,
    coalesce(nullif(temperature_c, 'nan') >= 40, FALSE) OR coalesce(nullif(temperature_c, 'nan') <= -20, FALSE)
      OR coalesce(nullif(wind_speed_kmh, 'nan') >= 60, FALSE) AS extreme_weather_flag
  FROM {{silver_transform}} WHERE city IS NOT NULL AND ingested_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city ORDER BY ingested_at DESC) = 1
)
