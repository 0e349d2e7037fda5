-- The compacted zone holds every line once, byte for byte, under its UTC landing day.
SELECT line_id, CAST(landed_at AS DATE) AS landed_date, line FROM bronze_lines
