-- One row per stored reading key; the smallest non-key values win, nulls last.
WITH dedup AS (
  SELECT city, country, latitude, longitude, ingested_at, ingestion_date, temperature_c, humidity_pct, wind_speed_kmh, precipitation_mm, pm2_5, pm10, us_aqi FROM (
    SELECT *, row_number() OVER (
      PARTITION BY city, ingested_at
      ORDER BY country ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST, ingestion_date ASC NULLS LAST,
        temperature_c ASC NULLS LAST, humidity_pct ASC NULLS LAST, wind_speed_kmh ASC NULLS LAST,
        precipitation_mm ASC NULLS LAST, pm2_5 ASC NULLS LAST, pm10 ASC NULLS LAST, us_aqi ASC NULLS LAST) AS rn
    FROM silver_history
  ) WHERE rn = 1
)
SELECT * FROM dedup
