-- The records that the cost model predicts for, and whether they are held out from its training.
SELECT prscrbr_npi, brnd_name, gnrc_name, data_year, tot_clms, tot_drug_cst,
       coalesce(prscrbr_npi[-1] IN ('0', '5'), false) AS held_out
FROM staged_records
WHERE NOT is_suppressed AND tot_clms > 0
