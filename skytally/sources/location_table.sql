-- Accepted locations, one per slug.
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
)
SELECT * FROM accepted
