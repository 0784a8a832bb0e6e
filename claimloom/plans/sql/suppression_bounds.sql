SELECT gnrc_name, prscrbr_state_abrvtn,
       count(*) AS num_records,
       count(*) FILTER (is_suppressed) AS suppressed_rows,
       coalesce(sum(if(is_suppressed, 0, tot_clms)), 0)::BIGINT AS reported_claims,
       coalesce(sum(if(is_suppressed, 1, tot_clms)), 0)::BIGINT AS claims_low,
       coalesce(sum(if(is_suppressed, 10, tot_clms)), 0)::BIGINT AS claims_high,
       coalesce(sum(if(is_suppressed, 0, tot_drug_cst)), 0)::DECIMAL(28, 2) AS reported_cost,
       coalesce(sum(if(is_suppressed, tot_drug_cst, 0)), 0)::DECIMAL(28, 2) AS excluded_cost
FROM staged_records
GROUP BY ALL
