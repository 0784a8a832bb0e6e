SELECT prscrbr_npi, prscrbr_last_org_name, prscrbr_state_abrvtn, tot_clms, tot_drug_cst FROM staged_records
