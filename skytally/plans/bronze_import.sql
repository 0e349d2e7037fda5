-- Silver with the readings of those recordings that are one JSON object, under their own times.
WITH files AS (
  SELECT row_number() OVER (ORDER BY encode(file_name)) AS line_id, file_name AS file_path, modified_at AS landed_at,
    ltrim(body, chr(65279)) AS line FROM recordings
), merged AS (
  SELECT * FROM {{silver_merge from files}}
)
SELECT * FROM merged
