SELECT column_name,
       (row_number() OVER ())::INTEGER AS position,
       if(column_type = 'VARCHAR', 'string', 'int') AS data_type,
       contains(column_name, 'sprsn_flag') AS is_suppression_flag,
       (SELECT count(*) FROM source_records) AS row_count,
       (count(*) OVER ())::INTEGER AS column_count
FROM (DESCRIBE source_records)
