-- Per violated default range rule: violations and the five smallest city labels.
WITH long AS (
  SELECT rid, column_name, v FROM (
    SELECT row_number() OVER () AS rid,
      CAST(city AS VARCHAR) AS city, CAST(country AS VARCHAR) AS country,
      CAST(latitude AS VARCHAR) AS latitude, CAST(longitude AS VARCHAR) AS longitude,
      CAST(ingested_at AS VARCHAR) AS ingested_at, CAST(ingestion_date AS VARCHAR) AS ingestion_date,
      CAST(temperature_c AS VARCHAR) AS temperature_c, CAST(humidity_pct AS VARCHAR) AS humidity_pct,
      CAST(wind_speed_kmh AS VARCHAR) AS wind_speed_kmh, CAST(precipitation_mm AS VARCHAR) AS precipitation_mm,
      CAST(pm2_5 AS VARCHAR) AS pm2_5, CAST(pm10 AS VARCHAR) AS pm10, CAST(us_aqi AS VARCHAR) AS us_aqi
    FROM silver_history
  ) UNPIVOT INCLUDE NULLS (v FOR column_name IN (city, country, latitude, longitude, ingested_at, ingestion_date,
      temperature_c, humidity_pct, wind_speed_kmh, precipitation_mm, pm2_5, pm10, us_aqi))
), floating AS (
  SELECT * FROM (VALUES ('latitude'), ('longitude'), ('temperature_c'), ('humidity_pct'), ('wind_speed_kmh'),
    ('precipitation_mm'), ('pm2_5'), ('pm10'), ('us_aqi')) t(column_name)
), present AS (
  SELECT DISTINCT column_name FROM long
), rules AS (
  SELECT column_name, low, high FROM check_rules WHERE rule_set = 'silver_default' AND check_name = 'value_ranges'
), labels AS (
  SELECT rid, v AS city FROM long WHERE column_name = 'city'
), hits AS (
  SELECT r.column_name, lb.city
  FROM rules r JOIN long l ON l.column_name = r.column_name JOIN labels lb ON lb.rid = l.rid
  WHERE NOT isnan(try_cast(l.v AS DOUBLE)) AND (try_cast(l.v AS DOUBLE) < r.low OR try_cast(l.v AS DOUBLE) > r.high)
)
SELECT column_name, count(*) AS violations,
  coalesce(list_slice(list_sort(list(city) FILTER (WHERE city IS NOT NULL)), 1, 5), []) AS examples
FROM hits GROUP BY column_name
