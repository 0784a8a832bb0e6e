SELECT count(*) AS row_count, (SELECT count(*) FROM (DESCRIBE staged_records))::INTEGER AS column_count
FROM staged_records
