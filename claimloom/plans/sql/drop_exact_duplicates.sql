SELECT DISTINCT * FROM source_records
