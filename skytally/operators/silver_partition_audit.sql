-- Per stored Silver day: rows, rows without a time, rows filed more than a day from their UTC date.
SELECT ingestion_date, count(*) AS rows,
  count(*) FILTER (WHERE ingested_at IS NULL) AS untimed_rows,
  count(*) FILTER (WHERE abs(ingestion_date - CAST(ingested_at AS DATE)) > 1) AS misfiled_rows
FROM silver_history GROUP BY ingestion_date
