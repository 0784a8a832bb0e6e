WITH raw AS (
    SELECT * FROM (${record_filters}) JOIN candidate_slices USING (filter_field, filter_value)
), written AS (
    SELECT slice_id, count(*) AS clean_rows, count(*) FILTER (is_suppressed) AS suppressed_rows, ${visible_totals}
    FROM (SELECT DISTINCT * FROM (${normalized_rows}))
    GROUP BY ALL
)
SELECT slice_id, filter_field, filter_value, coalesce(raw_rows, 0) AS raw_rows,
       coalesce(clean_rows, 0) AS clean_rows, coalesce(suppressed_rows, 0) AS suppressed_rows,
       total_claims, total_cost
FROM candidate_slices
LEFT JOIN (SELECT slice_id, count(*) AS raw_rows FROM raw GROUP BY ALL) USING (slice_id)
LEFT JOIN written USING (slice_id)
