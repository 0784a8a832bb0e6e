WITH yearly AS (SELECT gnrc_name, data_year, ${record_totals} FROM (${exclude_suppressed}) GROUP BY ALL)
SELECT now.gnrc_name, now.data_year, now.total_claims, now.total_cost, earlier.total_cost AS previous_cost,
       if(previous_cost > 0, (now.total_cost - previous_cost) / previous_cost, NULL) AS cost_growth,
       if(now.total_cost IS NULL, NULL, (
           SELECT 1 + count(*) FROM yearly WHERE data_year = now.data_year AND total_cost > now.total_cost
       ))::INTEGER AS cost_rank
FROM yearly AS now
LEFT JOIN yearly AS earlier
    ON earlier.gnrc_name IS NOT DISTINCT FROM now.gnrc_name AND earlier.data_year = now.data_year - 1
