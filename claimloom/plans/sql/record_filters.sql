-- Each source record once for every filter that matches it.
SELECT record.*, filter_field, filter_value
FROM (
    UNPIVOT (SELECT source_records AS record, * EXCLUDE data_year FROM source_records)
    ON COLUMNS(* EXCLUDE record) INTO NAME filter_field VALUE filter_value
)
