-- Per volume rule: all rows against the minimum.
SELECT rule_set, position, min_rows, (SELECT count(*) FROM silver_history) AS row_count,
  (SELECT count(*) FROM silver_history) >= min_rows AS passed
FROM check_rules WHERE check_name = 'row_count'
