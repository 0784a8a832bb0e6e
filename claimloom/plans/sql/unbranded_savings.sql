WITH rated AS (
    SELECT *,
           sum(tot_drug_cst) FILTER (brnd_name = gnrc_name) OVER drug
               / sum(tot_30day_fills) FILTER (brnd_name = gnrc_name) OVER drug AS rate
    FROM (${exclude_suppressed})
    WHERE tot_30day_fills > 0 AND tot_drug_cst > 0 AND brnd_name <> '' AND gnrc_name <> ''
    WINDOW drug AS (PARTITION BY gnrc_name, data_year)
)
SELECT data_year, prscrbr_state_abrvtn, count(*) AS branded_records,
       sum(tot_drug_cst)::DECIMAL(28, 2) AS branded_cost,
       sum(least(tot_drug_cst, tot_30day_fills * rate)) AS cost_if_unbranded
FROM rated
WHERE brnd_name <> gnrc_name AND rate IS NOT NULL
GROUP BY ALL
