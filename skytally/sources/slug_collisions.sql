-- Slugs held by two or more distinct entries, valid or not.
WITH entries AS (SELECT DISTINCT name, country, latitude, longitude FROM locations WHERE name IS NOT NULL)
SELECT replace(lower(name), ' ', '_') AS slug, count(*) AS entries, list_sort(list(DISTINCT name)) AS names
FROM entries GROUP BY replace(lower(name), ' ', '_') HAVING count(*) >= 2
