-- As-of join of each city's possible hours with its latest reading by then.
WITH readings AS (
  SELECT * FROM {{silver_rebuild}} WHERE city IS NOT NULL AND ingested_at IS NOT NULL
), hours AS (
  SELECT DISTINCT city, time_bucket(INTERVAL 1 HOUR, ingested_at) + n * INTERVAL 1 HOUR AS hour FROM readings, range(0, 5) r(n)
)
SELECT h.city, h.hour, r.ingested_at, r.country, r.temperature_c, r.humidity_pct, r.wind_speed_kmh, r.precipitation_mm, r.pm2_5, r.pm10, r.us_aqi
FROM hours h ASOF JOIN readings r ON h.city = r.city AND h.hour >= r.ingested_at
WHERE h.hour - r.ingested_at <= INTERVAL 180 MINUTE
