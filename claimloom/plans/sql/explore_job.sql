SELECT * FROM (${compare_slices})
UNION ALL
SELECT '*', '*', count(*) FROM source_records
