SELECT prscrbr_type, total_claims, num_records
FROM (SELECT prscrbr_type, ${record_totals} FROM (${exclude_suppressed}) GROUP BY ALL)
