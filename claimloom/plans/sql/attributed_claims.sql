-- The staged records that have claims and a prescriber.
SELECT * FROM staged_records WHERE NOT is_suppressed AND tot_clms > 0 AND prscrbr_npi <> ''
