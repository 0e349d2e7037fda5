-- Per freshness rule on ingested_at: newest value and its age at 2026-01-01T00:00:00Z.
WITH newest AS (SELECT max(ingested_at) AS newest, count(*) AS n FROM silver_history)
SELECT r.rule_set, r.position, r.column_name,
  CASE WHEN r.column_name = 'ingested_at' THEN newest END AS newest,
  CASE WHEN r.column_name = 'ingested_at'
       THEN CAST(epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(newest) AS DOUBLE) / 60000000 END AS age_minutes,
  r.column_name = 'ingested_at' AND n > 0
    AND coalesce(CAST(epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(newest) AS DOUBLE) / 60000000 <= r.max_age_minutes, false) AS passed,
  r.column_name <> 'ingested_at' OR n = 0 AS blocking
FROM check_rules r, newest WHERE r.check_name = 'freshness'
