-- A rate of exactly three times the median, or a third of it, is no outlier, whatever the last bit says.
SELECT prscrbr_npi, brnd_name, gnrc_name, data_year, tot_clms, tot_drug_cst, rate AS cost_per_claim,
       median(rate) OVER product AS median_cost_per_claim,
       if(rate > median_cost_per_claim, 'high', 'low') AS direction
FROM (${priced_records})
WINDOW product AS (PARTITION BY brnd_name, gnrc_name, data_year)
QUALIFY count(*) OVER product >= 5
    AND round(greatest(rate / median_cost_per_claim, median_cost_per_claim / rate), 13) > 3
