${project_columns}
WHERE NOT is_suppressed
ORDER BY tot_clms DESC NULLS LAST, prscrbr_npi, prscrbr_last_org_name, prscrbr_state_abrvtn, tot_drug_cst
LIMIT 10
