-- Each forecast call: the payload on success, else why it failed.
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
SELECT response_id, run_id, location_name, CASE WHEN verdict IS NULL THEN body END AS payload, verdict AS error
FROM judged WHERE endpoint = 'forecast'
