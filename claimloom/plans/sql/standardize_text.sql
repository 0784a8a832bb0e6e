SELECT ${record_fields}, data_year
FROM (SELECT COLUMNS(lambda c: c NOT LIKE '%_name'), ${standard_names} FROM source_records)
