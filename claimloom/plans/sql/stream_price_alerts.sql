WITH raw AS (
    SELECT DISTINCT * FROM record_revisions
), baselines AS (
    SELECT brnd_name, gnrc_name, data_year, ${record_totals} FROM (${priced_records}) GROUP BY ALL
)
SELECT revision_id, published_at, prscrbr_npi, brnd_name, gnrc_name, data_year,
       tot_drug_cst / tot_clms AS cost_per_claim, total_cost / total_claims AS baseline
FROM (${normalized_rows}) JOIN baselines USING (brnd_name, gnrc_name, data_year)
WHERE NOT withdrawn AND tot_clms > 0 AND tot_drug_cst * total_claims > 3 * total_cost * tot_clms
