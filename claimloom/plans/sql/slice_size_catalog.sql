WITH slices AS (
    SELECT filter_field, filter_value, filter_value AS spelt_name,
           count(*) AS row_count, count(DISTINCT prscrbr_npi) AS prescribers
    FROM (${record_filters})
    WHERE filter_field IN ('gnrc_name', 'prscrbr_type', 'prscrbr_state_abrvtn')
    GROUP BY ALL
)
SELECT filter_field, filter_value, row_count, prescribers,
       (sum(row_count) OVER (PARTITION BY filter_field, spelt_name) - row_count)::BIGINT AS missed_rows
FROM (SELECT * EXCLUDE spelt_name, ${standard_names} FROM slices)
