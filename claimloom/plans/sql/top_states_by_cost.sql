SELECT * FROM (${cost_by_state}) ORDER BY total_cost DESC NULLS LAST, prscrbr_state_abrvtn NULLS LAST LIMIT 5
