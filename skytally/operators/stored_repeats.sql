-- Per stored day: rows, keys, surplus exact copies and keys with conflicting rows.
WITH whole AS (
  SELECT city, country, latitude, longitude, ingested_at, ingestion_date, temperature_c, humidity_pct, wind_speed_kmh, precipitation_mm, pm2_5, pm10, us_aqi, count(*) AS n FROM silver_history GROUP BY ALL
), per_key AS (
  SELECT ingestion_date, city, ingested_at, sum(n) AS rows, count(*) AS versions FROM whole GROUP BY ALL
)
SELECT ingestion_date, sum(rows) AS rows, count(*) AS keys, sum(rows) - sum(versions) AS exact_surplus,
  count(*) FILTER (WHERE versions >= 2) AS conflicting_keys
FROM per_key GROUP BY ingestion_date
