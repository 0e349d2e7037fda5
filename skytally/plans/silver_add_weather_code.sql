-- The merged Silver with the code in the line that the transform keeps for each reading.
WITH codes AS (
  SELECT t.city, t.ingested_at, CASE WHEN json_type(b.line::JSON, '$.weather_raw.current.weather_code') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    THEN CAST(json_extract_string(b.line, '$.weather_raw.current.weather_code') AS DOUBLE) END AS code
  FROM {{silver_transform}} t JOIN bronze_lines b USING (line_id)
), merged AS (
  SELECT m.*, row_number() OVER () > (SELECT count(*) FROM silver_history) AS is_new FROM {{silver_merge}} m
)
SELECT m.* EXCLUDE is_new, c.code AS weather_code FROM merged m LEFT JOIN codes c
ON CASE WHEN m.city IS NULL OR m.ingested_at IS NULL
  THEN NOT EXISTS (SELECT 1 FROM silver_history s WHERE s.city IS NOT DISTINCT FROM m.city AND s.ingested_at IS NOT DISTINCT FROM m.ingested_at)
    AND c.city IS NOT DISTINCT FROM m.city AND c.ingested_at IS NOT DISTINCT FROM m.ingested_at
  ELSE c.city = m.city AND c.ingested_at = m.ingested_at END
