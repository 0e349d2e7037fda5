-- Records landed per UTC run date: the lines that are one JSON object.
SELECT CAST(landed_at AS DATE) AS run_date, count(*) AS records
FROM bronze_lines WHERE json_type(try_cast(line AS JSON)) = 'OBJECT' GROUP BY CAST(landed_at AS DATE)
