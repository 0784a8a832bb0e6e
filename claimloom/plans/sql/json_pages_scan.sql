SELECT page_id, position::INTEGER AS position, run_id, page_offset,
       record ->> 'prscrbr_npi' AS prscrbr_npi,
       record ->> 'prscrbr_last_org_name' AS prscrbr_last_org_name,
       record ->> 'prscrbr_first_name' AS prscrbr_first_name,
       record ->> 'prscrbr_city' AS prscrbr_city,
       record ->> 'prscrbr_state_abrvtn' AS prscrbr_state_abrvtn,
       record ->> 'prscrbr_type' AS prscrbr_type,
       record ->> 'brnd_name' AS brnd_name,
       record ->> 'gnrc_name' AS gnrc_name,
       record ->> 'tot_clms' AS tot_clms,
       record ->> 'tot_30day_fills' AS tot_30day_fills,
       record ->> 'tot_day_suply' AS tot_day_suply,
       record ->> 'tot_drug_cst' AS tot_drug_cst,
       record ->> 'tot_benes' AS tot_benes,
       record ->> 'ge65_sprsn_flag' AS ge65_sprsn_flag,
       record ->> 'ge65_tot_clms' AS ge65_tot_clms,
       record ->> 'ge65_tot_30day_fills' AS ge65_tot_30day_fills,
       record ->> 'ge65_tot_drug_cst' AS ge65_tot_drug_cst,
       record ->> 'ge65_tot_day_suply' AS ge65_tot_day_suply,
       record ->> 'ge65_bene_sprsn_flag' AS ge65_bene_sprsn_flag,
       record ->> 'ge65_tot_benes' AS ge65_tot_benes
FROM (
    SELECT page_id, run_id, page_offset, unnest(range(records)) AS position, unnest(elements) AS record
    FROM (${good_pages})
)
