-- Select items: the records, claims and cost of a group.
count(*) AS num_records, sum(tot_clms)::BIGINT AS total_claims, sum(tot_drug_cst)::DECIMAL(28, 2) AS total_cost
