-- The volume, breadth and cost per claim by which prescribers are segmented.
SELECT prscrbr_npi, sum(tot_clms)::BIGINT AS total_claims, count(DISTINCT gnrc_name) AS drugs,
       sum(tot_drug_cst)::DOUBLE / total_claims AS cost_per_claim
FROM (${priced_records})
WHERE prscrbr_npi <> '' AND gnrc_name <> ''
GROUP BY prscrbr_npi
