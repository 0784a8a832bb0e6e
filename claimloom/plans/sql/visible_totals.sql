-- Select items: the claims and cost of a group's unsuppressed records.
(sum(tot_clms) FILTER (NOT is_suppressed))::BIGINT AS total_claims,
(sum(tot_drug_cst) FILTER (NOT is_suppressed))::DECIMAL(28, 2) AS total_cost
