-- Decodable recordings whose location fields differ from the list.
WITH entries AS (
  SELECT DISTINCT name, country, latitude, longitude FROM locations
), judged AS (
  SELECT *, replace(lower(name), ' ', '_') AS slug,
    CASE WHEN name IS NULL OR regexp_full_match(name, '\s*') THEN 'blank_name'
         WHEN country IS NULL THEN 'missing_country'
         WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_coordinates'
         WHEN NOT (latitude BETWEEN -90 AND 90) OR NOT (longitude BETWEEN -180 AND 180) OR isnan(latitude) OR isnan(longitude)
           THEN 'coordinates_out_of_range'
    END AS invalid
  FROM entries
), valid_per_slug AS (
  SELECT slug, count(*) AS n FROM judged WHERE invalid IS NULL GROUP BY slug
), accepted AS (
  SELECT j.slug, j.name, j.country, j.latitude, j.longitude
  FROM judged j JOIN valid_per_slug v ON j.slug = v.slug WHERE j.invalid IS NULL AND v.n = 1
), files AS (
  SELECT file_name, CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS body FROM recordings
), matched AS (
  SELECT a.slug, a.name, a.country AS l_country, a.latitude AS l_latitude, a.longitude AS l_longitude,
    a.slug || '.json' AS file_name, f.body IS NOT NULL AS found,
    coalesce(json_type(try_cast(f.body AS JSON)) = 'OBJECT', false) AS decodes,
    try_cast(f.body AS JSON) AS r
  FROM accepted a LEFT JOIN files f ON f.file_name = a.slug || '.json'
), replay AS (
  SELECT slug, name, l_country, l_latitude, l_longitude, file_name, found, decodes,
    CASE WHEN decodes AND json_type(r, '$.city') = 'VARCHAR' THEN json_extract_string(r, '$.city') END AS city,
    CASE WHEN decodes AND json_type(r, '$.country') = 'VARCHAR' THEN json_extract_string(r, '$.country') END AS country,
    CASE WHEN decodes AND json_type(r, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(r, '$.latitude') AS DOUBLE) END AS latitude,
    CASE WHEN decodes AND json_type(r, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(r, '$.longitude') AS DOUBLE) END AS longitude,
    CASE WHEN decodes AND json_type(r, '$.weather_raw.current.temperature_2m') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
      THEN CAST(json_extract_string(r, '$.weather_raw.current.temperature_2m') AS DOUBLE) END AS temperature_c,
    CASE WHEN decodes THEN '2026-01-01T00:00:00+00:00' END AS ingested_at
  FROM matched
), diffs AS (
  SELECT slug,
    (CASE WHEN city IS DISTINCT FROM name THEN ['city'] ELSE [] END)
    || (CASE WHEN country IS DISTINCT FROM l_country THEN ['country'] ELSE [] END)
    || (CASE WHEN latitude IS DISTINCT FROM l_latitude THEN ['latitude'] ELSE [] END)
    || (CASE WHEN longitude IS DISTINCT FROM l_longitude THEN ['longitude'] ELSE [] END) AS fields
  FROM replay WHERE decodes
)
SELECT slug, fields FROM diffs WHERE len(fields) > 0
