-- Flag each stored reading taken in extreme heat, cold or wind; NaN counts as unknown.
WITH v AS (
  SELECT city, ingested_at, temperature_c, wind_speed_kmh,
    CASE WHEN NOT isnan(temperature_c) THEN temperature_c END AS t,
    CASE WHEN NOT isnan(wind_speed_kmh) THEN wind_speed_kmh END AS w
  FROM silver_history
)
SELECT city, ingested_at, temperature_c, wind_speed_kmh, (t >= 40 OR t <= -20 OR w >= 60) AS extreme_weather_flag
FROM v
