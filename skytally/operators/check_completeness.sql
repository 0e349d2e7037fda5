-- Per completeness rule: whether the column exists and how many values are null (or NaN).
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
), counts AS (
  SELECT l.column_name,
    count(*) FILTER (WHERE v IS NULL OR (l.column_name IN (SELECT column_name FROM floating) AND lower(v) = 'nan')) AS null_count
  FROM long l GROUP BY l.column_name
)
SELECT r.rule_set, r.position, r.column_name, c.column_name IS NOT NULL AS present, c.null_count,
  coalesce(c.null_count = 0, false) AS passed
FROM check_rules r LEFT JOIN counts c ON c.column_name = r.column_name
WHERE r.check_name = 'completeness'
