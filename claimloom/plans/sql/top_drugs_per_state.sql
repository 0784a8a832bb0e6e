SELECT data_year, prscrbr_state_abrvtn,
       (row_number() OVER (state_year ORDER BY total_cost DESC, gnrc_name NULLS LAST))::INTEGER AS rank,
       gnrc_name, total_cost, total_cost / nullif(sum(total_cost) OVER state_year, 0) AS cost_share
FROM (SELECT data_year, prscrbr_state_abrvtn, gnrc_name, ${visible_totals} FROM staged_records GROUP BY ALL)
WHERE total_cost IS NOT NULL
WINDOW state_year AS (PARTITION BY data_year, prscrbr_state_abrvtn)
QUALIFY rank <= 5
