-- Full outer comparison of the published and the rebuilt Gold, one value per column and location-day.
WITH rebuilt AS (SELECT * FROM {{silver_rebuild}}),
old AS (SELECT * FROM {{gold_daily}}),
new AS (SELECT * FROM {{gold_daily of rebuilt}}),
pairs AS (
  SELECT o.reading_count AS readings_before, n.reading_count AS readings_after,
    CASE WHEN o.reading_count IS NULL THEN n.city ELSE o.city END AS city,
    CASE WHEN o.reading_count IS NULL THEN n.country ELSE o.country END AS country,
    CASE WHEN o.reading_count IS NULL THEN n.ingestion_date ELSE o.ingestion_date END AS ingestion_date,
    CASE WHEN o.reading_count IS NULL THEN 'added' WHEN n.reading_count IS NULL THEN 'removed' ELSE 'changed' END AS change,
    list_filter([
      CASE WHEN o.avg_temp_c IS DISTINCT FROM n.avg_temp_c THEN 'avg_temp_c' END,
      CASE WHEN o.max_temp_c IS DISTINCT FROM n.max_temp_c THEN 'max_temp_c' END,
      CASE WHEN o.min_temp_c IS DISTINCT FROM n.min_temp_c THEN 'min_temp_c' END,
      CASE WHEN o.avg_humidity_pct IS DISTINCT FROM n.avg_humidity_pct THEN 'avg_humidity_pct' END,
      CASE WHEN o.avg_wind_speed_kmh IS DISTINCT FROM n.avg_wind_speed_kmh THEN 'avg_wind_speed_kmh' END,
      CASE WHEN o.total_precipitation_mm IS DISTINCT FROM n.total_precipitation_mm THEN 'total_precipitation_mm' END,
      CASE WHEN o.avg_us_aqi IS DISTINCT FROM n.avg_us_aqi THEN 'avg_us_aqi' END,
      CASE WHEN o.reading_count IS DISTINCT FROM n.reading_count THEN 'reading_count' END,
      CASE WHEN o.aqi_category IS DISTINCT FROM n.aqi_category THEN 'aqi_category' END,
      CASE WHEN o.extreme_weather_flag IS DISTINCT FROM n.extreme_weather_flag THEN 'extreme_weather_flag' END
    ], lambda x: x IS NOT NULL) AS columns
  FROM old o FULL JOIN new n
  ON coalesce('=' || o.city, '') = coalesce('=' || n.city, '') AND coalesce('=' || o.country, '') = coalesce('=' || n.country, '')
    AND coalesce(o.ingestion_date, DATE '0001-01-01') = coalesce(n.ingestion_date, DATE '0001-01-01')
)
SELECT city, country, ingestion_date, change, CASE WHEN change = 'changed' THEN columns ELSE [] END AS changed_columns, readings_before, readings_after
FROM pairs WHERE change <> 'changed' OR len(columns) > 0
