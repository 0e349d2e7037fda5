-- Per location and endpoint: calls, successes and failure kinds.
WITH judged AS (
  SELECT *,
    CASE
      WHEN status IS NOT NULL AND status <> 200 THEN 'http ' || CAST(status AS VARCHAR)
      WHEN elapsed_ms > 15000 OR lower(error) LIKE '%timeout%' OR lower(error) LIKE '%timed out%' THEN 'timeout'
      WHEN status IS NULL THEN 'transport'
      WHEN coalesce(json_type(try_cast(body AS JSON)), '') <> 'OBJECT' THEN 'invalid_json'
    END AS verdict
  FROM api_responses
)
SELECT location_name, endpoint, count(*) AS calls, count(*) FILTER (WHERE verdict IS NULL) AS ok,
  count(*) FILTER (WHERE status IS NOT NULL AND status <> 200) AS http_errors,
  count(*) FILTER (WHERE verdict = 'timeout') AS timeouts,
  count(*) FILTER (WHERE status IS NULL AND verdict <> 'timeout') AS transport_errors,
  count(*) FILTER (WHERE status = 200 AND (coalesce(json_type(try_cast(body AS JSON)), '') <> 'OBJECT' OR elapsed_ms > 15000)) AS invalid_bodies,
  1.0 - count(*) FILTER (WHERE verdict IS NULL) / count(*) AS failure_rate
FROM judged GROUP BY location_name, endpoint
