-- The failed (run, location) pairs and the call that failed first.
WITH judged AS (
  SELECT *,
    CASE
      WHEN status IS NOT NULL AND status <> 200 THEN 'http ' || CAST(status AS VARCHAR)
      WHEN elapsed_ms > 15000 OR lower(error) LIKE '%timeout%' OR lower(error) LIKE '%timed out%' THEN 'timeout'
      WHEN status IS NULL THEN 'transport'
      WHEN coalesce(json_type(try_cast(body AS JSON)), '') <> 'OBJECT' THEN 'invalid_json'
    END AS verdict
  FROM api_responses
), f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, location_name ORDER BY requested_at, response_id) AS rn
                 FROM judged WHERE endpoint = 'forecast') WHERE rn = 1
), a AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, location_name ORDER BY requested_at, response_id) AS rn
                 FROM judged WHERE endpoint = 'air_quality') WHERE rn = 1
), pairs AS (
  SELECT k.run_id, k.location_name,
    CASE WHEN f.response_id IS NULL THEN 'forecast_missing'
         WHEN f.verdict IS NOT NULL THEN 'forecast_' || f.verdict
         WHEN a.response_id IS NULL THEN 'air_missing'
         WHEN a.verdict IS NOT NULL THEN 'air_' || a.verdict
         ELSE 'ok' END AS outcome,
    f.response_id IS NULL OR f.verdict IS NOT NULL AS forecast_failed,
    f.status AS f_status, f.error AS f_error, a.status AS a_status, a.error AS a_error
  FROM (SELECT DISTINCT run_id, location_name FROM api_responses) k
  LEFT JOIN f USING (run_id, location_name) LEFT JOIN a USING (run_id, location_name)
)
SELECT run_id, location_name, CASE WHEN forecast_failed THEN 'forecast' ELSE 'air_quality' END AS failed_endpoint,
  CASE WHEN forecast_failed THEN f_status ELSE a_status END AS status,
  CASE WHEN forecast_failed THEN f_error ELSE a_error END AS transport_error,
  outcome AS reason
FROM pairs WHERE outcome <> 'ok'
