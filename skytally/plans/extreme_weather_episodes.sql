-- Extreme readings with the same number of calm ones before them in their city form an episode.
WITH once AS (
  SELECT city, ingested_at, nullif(temperature_c, 'nan') AS t, nullif(wind_speed_kmh, 'nan') AS w FROM {{vetted_readings}}
  WHERE city IS NOT NULL AND ingested_at IS NOT NULL
), flagged AS (
  SELECT *, coalesce(t >= 40, FALSE) OR coalesce(t <= -20, FALSE) OR coalesce(w >= 60, FALSE) AS extreme FROM once
), numbered AS (
  SELECT *, count(*) FILTER (NOT extreme) OVER (PARTITION BY city ORDER BY ingested_at) AS calm FROM flagged
)
SELECT city, min(ingested_at) AS episode_start, max(ingested_at) AS episode_end, count(*) AS readings,
  max(t) AS max_temp_c, min(t) AS min_temp_c, max(w) AS max_wind_kmh
FROM numbered WHERE extreme GROUP BY city, calm
