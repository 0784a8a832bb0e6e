WITH states AS (
    SELECT 'top_5_prescriber_states_by_cost' AS check_name, prscrbr_state_abrvtn AS group_key,
           row_number() OVER (ORDER BY total_cost DESC NULLS LAST, prscrbr_state_abrvtn NULLS LAST) AS rank,
           total_cost, num_records
    FROM (${top_states_by_cost})
), specialties AS (
    SELECT 'top_5_prescriber_types_by_claims' AS check_name, prscrbr_type AS group_key,
           row_number() OVER (ORDER BY total_claims DESC NULLS LAST, prscrbr_type NULLS LAST) AS rank,
           total_claims, num_records
    FROM (${top_types_by_claims})
), results (check_name, group_key, metric, rank, value) AS (
    SELECT check_name, group_key, 'total_cost', rank, total_cost FROM states
    UNION ALL SELECT check_name, group_key, 'num_records', rank, num_records FROM states
    UNION ALL SELECT check_name, group_key, 'total_claims', rank, total_claims FROM specialties
    UNION ALL SELECT check_name, group_key, 'num_records', rank, num_records FROM specialties
    UNION ALL SELECT 'row_count', NULL, 'row_count', NULL, row_count FROM (${row_count})
    UNION ALL SELECT 'suppressed_pct', NULL, 'pct_suppressed', NULL, pct_suppressed::DECIMAL(28, 2)
              FROM (${suppressed_pct})
    UNION ALL SELECT 'total_cost_and_claims', NULL, 'total_drug_cost', NULL, total_drug_cost
              FROM (${total_cost_and_claims})
    UNION ALL SELECT 'total_cost_and_claims', NULL, 'total_claims', NULL, total_claims
              FROM (${total_cost_and_claims})
    UNION ALL SELECT 'expected_row_count', NULL, 'expected', NULL, expected FROM (${reconcile_row_count})
    UNION ALL SELECT 'expected_row_count', NULL, 'matches', NULL, matches::INTEGER FROM (${reconcile_row_count})
)
SELECT * REPLACE (rank::INTEGER AS rank, value::DECIMAL(28, 2) AS value) FROM results
