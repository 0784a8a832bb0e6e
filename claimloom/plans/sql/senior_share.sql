SELECT gnrc_name, data_year, count(*) AS num_records, count(*) - count(ge65_tot_clms) AS hidden_records,
       sum(ge65_tot_clms) FILTER (has_claims) / nullif(sum(tot_clms) FILTER (has_claims), 0) AS senior_claim_share,
       sum(ge65_tot_drug_cst) FILTER (has_costs) / nullif(sum(tot_drug_cst) FILTER (has_costs), 0) AS senior_cost_share
FROM (
    SELECT *,
           tot_clms IS NOT NULL AND ge65_tot_clms IS NOT NULL AS has_claims,
           tot_drug_cst IS NOT NULL AND ge65_tot_drug_cst IS NOT NULL AS has_costs
    FROM (${exclude_suppressed})
)
GROUP BY ALL
