WITH keys AS (
    SELECT data_year, gnrc_name,
           count(*) FILTER (NOT withdrawn AND loaded IS NULL) AS keys_added,
           count(*) FILTER (NOT withdrawn AND loaded) AS keys_replaced,
           count(*) FILTER (withdrawn AND loaded) AS keys_withdrawn
    FROM (${winning_revisions})
    LEFT JOIN (SELECT DISTINCT prscrbr_npi, brnd_name, gnrc_name, data_year, true AS loaded FROM staged_records)
        USING (prscrbr_npi, brnd_name, gnrc_name, data_year)
    GROUP BY ALL
), merged_less_staged AS (
    SELECT data_year, gnrc_name, tot_clms, tot_drug_cst FROM (${merge_revisions_job}) WHERE NOT is_suppressed
    UNION ALL
    SELECT data_year, gnrc_name, -tot_clms, -tot_drug_cst FROM staged_records WHERE NOT is_suppressed
)
SELECT keys.*,
       coalesce(sum(tot_clms), 0)::BIGINT AS claims_change,
       coalesce(sum(tot_drug_cst), 0)::DECIMAL(28, 2) AS cost_change
FROM keys LEFT JOIN merged_less_staged USING (data_year, gnrc_name)
WHERE keys_added + keys_replaced + keys_withdrawn > 0
GROUP BY ALL
