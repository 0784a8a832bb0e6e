-- The staged records that have a cost per claim.
SELECT *, tot_drug_cst::DOUBLE / tot_clms AS rate
FROM staged_records
WHERE NOT is_suppressed AND tot_clms > 0 AND tot_drug_cst > 0
