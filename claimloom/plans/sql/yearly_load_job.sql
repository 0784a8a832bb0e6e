SELECT data_year, prscrbr_state_abrvtn, count(*) AS num_records,
       count(*) FILTER (is_suppressed) AS suppressed_rows, count(DISTINCT prscrbr_npi) AS prescribers,
       ${visible_totals}
FROM (
    SELECT * FROM staged_records WHERE data_year NOT IN (SELECT data_year FROM source_records)
    UNION ALL
    SELECT * FROM (${clean_records})
)
GROUP BY ALL
