-- Each inserted reading belongs to the hour in which its kept line landed.
WITH inserted AS (
  SELECT time_bucket(INTERVAL 1 HOUR, b.landed_at) AS refresh_hour, t.* FROM {{silver_transform}} t
  JOIN bronze_lines b USING (line_id)
  WHERE NOT EXISTS (
    SELECT 1 FROM silver_history s WHERE s.city IS NOT DISTINCT FROM t.city AND s.ingested_at IS NOT DISTINCT FROM t.ingested_at)
)
SELECT refresh_hour, lines, coalesce(inserted, 0) AS inserted, coalesce(days, 0) AS days_rewritten, coalesce(groups, 0) AS groups_recomputed
FROM (SELECT time_bucket(INTERVAL 1 HOUR, landed_at) AS refresh_hour, count(*) AS lines FROM bronze_lines GROUP BY 1)
LEFT JOIN (
  SELECT refresh_hour, count(*) AS inserted, count(DISTINCT coalesce(CAST(ingestion_date AS VARCHAR), '')) AS days,
    count(DISTINCT (city, country, ingestion_date)) AS groups
  FROM inserted GROUP BY 1
) USING (refresh_hour)
