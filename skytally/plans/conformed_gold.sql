-- Readings renamed to the one accepted location of their name's form, one per reading key, then Gold.
WITH forms AS (
  SELECT lower(trim(name)) AS form, any_value(name) AS name, any_value(country) AS place_country, any_value(latitude) AS lat, any_value(longitude) AS lon
  FROM {{location_table}} GROUP BY 1 HAVING count(*) = 1
), named AS (
  SELECT r.* REPLACE (f.name AS city, f.place_country AS country, f.lat AS latitude, f.lon AS longitude)
  FROM {{silver_rebuild}} r JOIN forms f ON lower(trim(r.city)) = f.form
), once AS (
  SELECT * FROM {{dedup_readings of named}}
)
SELECT * FROM {{gold_daily of once}}
