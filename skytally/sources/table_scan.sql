-- The stored Silver as it is.
SELECT city, country, latitude, longitude, ingested_at, ingestion_date, temperature_c, humidity_pct, wind_speed_kmh, precipitation_mm, pm2_5, pm10, us_aqi FROM silver_history
