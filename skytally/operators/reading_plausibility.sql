-- Self-join of each reading with those of its city in the 168 hours before it.
WITH readings AS (
  SELECT city, ingested_at, temperature_c, CAST(temperature_c AS DECIMAL(28, 6)) AS t FROM {{vetted_readings}}
  WHERE city IS NOT NULL AND ingested_at IS NOT NULL AND isfinite(temperature_c)
), past AS (
  SELECT r.city, r.ingested_at, r.temperature_c, count(p.t) AS n, sum(p.t) AS s, stddev_samp(CAST(p.t AS DOUBLE)) AS spread, min(p.t) AS low, max(p.t) AS high
  FROM readings r LEFT JOIN readings p
  ON p.city = r.city AND p.ingested_at < r.ingested_at AND p.ingested_at >= r.ingested_at - INTERVAL 168 HOUR
  GROUP BY ALL
)
SELECT city, ingested_at, temperature_c, n AS past_readings,
  CASE WHEN n > 0 THEN sign(s) * ((2 * abs(CAST(s * 1000000 AS HUGEINT)) + n * 100000) // (2 * n * 100000)) / 10.0 END AS past_mean_c,
  CASE WHEN n > 1 AND high > low THEN round((temperature_c - CAST(s AS DOUBLE) / n) / spread, 4) END AS deviation
FROM past
