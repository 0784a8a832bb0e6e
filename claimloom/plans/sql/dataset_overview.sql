-- Whole hundredths of a percent are computed in integers, so that halves go up exactly.
SELECT *, ((20000 * suppressed_rows + total_rows) // nullif(2 * total_rows, 0)) / 100 AS pct_suppressed
FROM (
    SELECT count(*), count(DISTINCT prscrbr_npi), count(DISTINCT prscrbr_state_abrvtn), count(*) FILTER (is_suppressed)
    FROM staged_records
) AS counts (total_rows, unique_prescribers, states_represented, suppressed_rows)
