SELECT *
FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM source_records)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
WHERE null_count > 0
