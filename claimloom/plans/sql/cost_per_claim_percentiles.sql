SELECT gnrc_name, data_year, count(*) AS num_records, sum(tot_drug_cst)::DOUBLE / sum(tot_clms) AS avg_cost_per_claim,
       quantile_cont(rate, 0.25) AS p25, quantile_cont(rate, 0.5) AS p50,
       quantile_cont(rate, 0.75) AS p75, quantile_cont(rate, 0.95) AS p95
FROM (${priced_records})
GROUP BY ALL
