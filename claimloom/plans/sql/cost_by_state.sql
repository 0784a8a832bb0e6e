SELECT prscrbr_state_abrvtn, total_cost, num_records
FROM (SELECT prscrbr_state_abrvtn, ${record_totals} FROM (${exclude_suppressed}) GROUP BY ALL)
