WITH expected AS (
    SELECT DISTINCT data_year, filter_field, filter_value, ${record_fields} FROM (${record_filters})
), fetched AS (
    SELECT DISTINCT data_year, filter_field, filter_value, ${record_fields}
    FROM (${json_pages_scan}) JOIN extract_runs USING (run_id)
), members AS (
    SELECT 'expected' AS kind, * FROM expected
    UNION ALL SELECT 'fetched', * FROM fetched
    UNION ALL SELECT 'missing', * FROM (FROM expected EXCEPT FROM fetched)
    UNION ALL SELECT 'unexpected', * FROM (FROM fetched EXCEPT FROM expected)
)
SELECT data_year, filter_field, filter_value,
       count(*) FILTER (kind = 'expected') AS expected_records,
       count(*) FILTER (kind = 'fetched') AS fetched_records,
       count(*) FILTER (kind = 'missing') AS missing_records,
       count(*) FILTER (kind = 'unexpected') AS unexpected_records
FROM (SELECT DISTINCT data_year, filter_field, filter_value FROM extract_runs)
LEFT JOIN members USING (data_year, filter_field, filter_value)
GROUP BY ALL
