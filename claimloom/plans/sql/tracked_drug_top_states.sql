WITH raw AS (${slice_filter})
SELECT prscrbr_state_abrvtn, sum(tot_drug_cst)::DECIMAL(28, 2) AS total_cost, count(*) AS num_records
FROM (${cleaned_rows})
WHERE NOT is_suppressed
GROUP BY ALL
ORDER BY total_cost DESC NULLS LAST, prscrbr_state_abrvtn NULLS LAST
LIMIT 5
