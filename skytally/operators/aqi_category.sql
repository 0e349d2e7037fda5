-- Band each stored reading's raw AQI; null and NaN fall into the top band.
SELECT city, ingested_at, us_aqi,
  CASE WHEN NOT isnan(us_aqi) AND us_aqi <= 50 THEN 'Good'
       WHEN NOT isnan(us_aqi) AND us_aqi <= 100 THEN 'Moderate'
       WHEN NOT isnan(us_aqi) AND us_aqi <= 150 THEN 'Unhealthy for Sensitive Groups'
       WHEN NOT isnan(us_aqi) AND us_aqi <= 200 THEN 'Unhealthy'
       ELSE 'Very Unhealthy' END AS aqi_category
FROM silver_history
