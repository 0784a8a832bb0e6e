WITH raw AS (SELECT * FROM source_records)
SELECT ${record_fields}, data_year FROM (${parsed_rows})
