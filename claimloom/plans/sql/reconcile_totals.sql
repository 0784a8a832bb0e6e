WITH totals AS (
    SELECT if(grouping(prscrbr_state_abrvtn) = 1, 'all', 'state') AS scope, prscrbr_state_abrvtn,
           [count(*) FILTER (side = 'source'),
            sum(tot_clms) FILTER (side = 'source' AND NOT is_suppressed)::BIGINT,
            sum(tot_drug_cst) FILTER (side = 'source' AND NOT is_suppressed)]::DECIMAL(28, 2)[] AS of_source,
           [count(*) FILTER (side = 'target'),
            sum(tot_clms) FILTER (side = 'target' AND NOT is_suppressed)::BIGINT,
            sum(tot_drug_cst) FILTER (side = 'target' AND NOT is_suppressed)]::DECIMAL(28, 2)[] AS of_target
    FROM (${extract_and_load})
    GROUP BY ROLLUP (prscrbr_state_abrvtn)
)
SELECT *, source_value IS NOT DISTINCT FROM target_value AS matches
FROM (
    SELECT scope, prscrbr_state_abrvtn, unnest(['row_count', 'total_claims', 'total_drug_cost']) AS metric,
           unnest(of_source) AS source_value, unnest(of_target) AS target_value
    FROM totals
)
