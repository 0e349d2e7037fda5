-- Per schema rule: the column's declared type and whether it is of the expected kind.
WITH declared AS (
  SELECT column_name,
    CASE column_type
      WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float'
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'SMALLINT' THEN 'smallint' WHEN 'TINYINT' THEN 'tinyint'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      ELSE lower(column_type) END AS actual_type
  FROM (DESCRIBE silver_history)
), kinds AS (
  SELECT * FROM (VALUES
    ('floating', 'float'), ('floating', 'double'), ('float', 'float'), ('float', 'double'),
    ('integer', 'tinyint'), ('integer', 'smallint'), ('integer', 'int'), ('integer', 'bigint'),
    ('string', 'string'), ('boolean', 'boolean'), ('date', 'date'),
    ('datetime', 'timestamp'), ('datetime', 'timestamp_ntz')) t(kind, actual_type)
)
SELECT r.rule_set, r.position, r.column_name, r.expected_kind, d.actual_type,
  d.actual_type IS NOT NULL AND (
    EXISTS (SELECT 1 FROM kinds k WHERE k.kind = lower(r.expected_kind) AND k.actual_type = d.actual_type)
    OR (lower(r.expected_kind) = 'decimal' AND d.actual_type LIKE 'decimal%')) AS passed
FROM check_rules r LEFT JOIN declared d ON d.column_name = r.column_name
WHERE r.check_name = 'schema'
