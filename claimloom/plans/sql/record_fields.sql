-- The twenty fields of a record, in table order.
prscrbr_npi, prscrbr_last_org_name, prscrbr_first_name, prscrbr_city, prscrbr_state_abrvtn, prscrbr_type,
brnd_name, gnrc_name, tot_clms, tot_30day_fills, tot_day_suply, tot_drug_cst, tot_benes,
ge65_sprsn_flag, ge65_tot_clms, ge65_tot_30day_fills, ge65_tot_drug_cst, ge65_tot_day_suply,
ge65_bene_sprsn_flag, ge65_tot_benes
