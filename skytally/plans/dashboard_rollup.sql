-- Grouping sets over the vetted Gold; the grouping number tells null groups from levels.
WITH gold AS (
  SELECT *, CAST(date_trunc('month', ingestion_date) AS DATE) AS month, CAST(avg_temp_c AS DECIMAL(28, 6)) AS t, CAST(avg_us_aqi AS DECIMAL(28, 6)) AS a
  FROM {{quarantined_refresh}}
), sums AS (
  SELECT grouping(city, country) AS g, month, country, city, count(*) AS location_days, sum(t) AS ts, count(t) AS tn, max(max_temp_c) AS max_temp_c,
    min(min_temp_c) AS min_temp_c, sum(a) AS s, count(a) AS n, count(*) FILTER (extreme_weather_flag) AS extreme_days
  FROM gold GROUP BY GROUPING SETS ((month, country, city), (month, country), (month))
), means AS (
  SELECT *, CASE WHEN tn > 0 THEN sign(ts) * ((2 * abs(CAST(ts * 1000000 AS HUGEINT)) + tn * 100000) // (2 * tn * 100000)) / 10.0 END AS avg_temp_c,
    CASE WHEN n > 0 THEN CAST((2 * CAST(s * 1000000 AS HUGEINT) + n * 1000000) // (2 * n * 1000000) AS DOUBLE) END AS avg_us_aqi
  FROM sums
)
SELECT CASE g WHEN 0 THEN 'location' WHEN 2 THEN 'country' ELSE 'all' END AS level, month, country, city, location_days, avg_temp_c, max_temp_c, min_temp_c, avg_us_aqi,
  CASE WHEN avg_us_aqi <= 50 THEN 'Good' WHEN avg_us_aqi <= 100 THEN 'Moderate' WHEN avg_us_aqi <= 150 THEN 'Unhealthy for Sensitive Groups'
    WHEN avg_us_aqi <= 200 THEN 'Unhealthy' ELSE 'Very Unhealthy' END AS aqi_category, extreme_days
FROM means
