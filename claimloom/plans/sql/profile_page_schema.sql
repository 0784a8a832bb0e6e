WITH records AS (
    SELECT data_year, fetched_at, unnest(elements) AS record,
           sum(records) OVER (PARTITION BY data_year) AS year_records
    FROM (${good_pages}) JOIN extract_runs USING (run_id)
)
SELECT data_year, key_name,
       count(*) AS records_with_key,
       count(*) FILTER (json_type(record, '/' || key_name) = 'NULL') AS null_values,
       (max(year_records) - count(*))::BIGINT AS records_without_key,
       key_name IN (SELECT column_name FROM (DESCRIBE SELECT ${record_fields} FROM source_records)) AS is_known,
       contains(key_name, 'sprsn_flag') AS is_suppression_flag,
       min(fetched_at) AS first_seen
FROM (SELECT *, unnest(json_keys(record)) AS key_name FROM records)
GROUP BY data_year, key_name
