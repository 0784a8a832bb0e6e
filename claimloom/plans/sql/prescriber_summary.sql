SELECT prscrbr_npi, data_year, count(*) AS num_records, count(*) FILTER (is_suppressed) AS suppressed_rows,
       count(DISTINCT gnrc_name) AS drugs, ${visible_totals},
       first(gnrc_name ORDER BY drug_cost DESC, gnrc_name)
           FILTER (gnrc_name IS NOT NULL AND drug_cost IS NOT NULL) AS top_drug
FROM (
    SELECT *,
           sum(if(is_suppressed, NULL, tot_drug_cst)) OVER (PARTITION BY prscrbr_npi, data_year, gnrc_name) AS drug_cost
    FROM staged_records
    WHERE prscrbr_npi <> ''
)
GROUP BY ALL
