-- Versions of each reading in landing order; a version counts where it differs from the one before it.
WITH versions AS (
  SELECT *, NULL::TIMESTAMPTZ AS landed_at, NULL::BIGINT AS line_id FROM {{dedup_readings}}
  UNION ALL BY NAME SELECT * FROM {{silver_clean}}
), compared AS (
  SELECT *, (country, latitude, longitude, ingestion_date, temperature_c, humidity_pct, wind_speed_kmh, precipitation_mm, pm2_5, pm10, us_aqi) AS held,
    lag(held) OVER w AS before, row_number() OVER w AS n, lead(1) OVER w IS NULL AS is_last
  FROM versions WINDOW w AS (PARTITION BY city, ingested_at ORDER BY landed_at NULLS FIRST, line_id NULLS FIRST)
), counted AS (
  SELECT *, CAST(count(*) FILTER (n > 1 AND held IS DISTINCT FROM before) OVER (PARTITION BY city, ingested_at) AS BIGINT) AS revisions FROM compared
)
SELECT city, country, latitude, longitude, ingested_at, ingestion_date, temperature_c, humidity_pct, wind_speed_kmh, precipitation_mm, pm2_5, pm10, us_aqi, revisions
FROM counted WHERE is_last
