-- Gold of the rows that break no completeness or range rule, stored repeats included.
WITH rules AS (
  SELECT check_name, column_name, low, high FROM check_rules
  WHERE rule_set = 'silver_default' AND check_name IN ('completeness', 'value_ranges')
), rows AS (
  SELECT row_number() OVER () AS id, * FROM (
    SELECT *, NULL AS landed_at, NULL AS line_id FROM silver_history
    UNION ALL BY NAME SELECT * FROM {{silver_clean}}
  )
), fields AS (
  UNPIVOT (SELECT id, coalesce(CAST(COLUMNS(* EXCLUDE (id, landed_at, line_id)) AS VARCHAR), '<null>') FROM rows)
  ON COLUMNS(* EXCLUDE id) INTO NAME column_name VALUE held
), bad AS (
  SELECT DISTINCT id FROM fields JOIN rules USING (column_name)
  WHERE CASE check_name
    WHEN 'completeness' THEN held IN ('<null>', 'nan')
    ELSE held <> 'nan' AND (try_cast(held AS DOUBLE) < low OR try_cast(held AS DOUBLE) > high) END
), good AS (
  SELECT * FROM rows ANTI JOIN bad USING (id)
), landed AS (
  SELECT * FROM good WHERE line_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city, ingested_at ORDER BY landed_at, line_id) = 1
), merged AS (
  SELECT * EXCLUDE (id, landed_at, line_id) FROM good WHERE line_id IS NULL
  UNION ALL BY NAME
  SELECT * EXCLUDE (id, landed_at, line_id) FROM landed l WHERE NOT EXISTS (
    SELECT 1 FROM good g WHERE g.line_id IS NULL AND g.city IS NOT DISTINCT FROM l.city AND g.ingested_at IS NOT DISTINCT FROM l.ingested_at)
)
SELECT * FROM {{gold_daily of merged}}
