WITH loaded AS (SELECT * FROM staged_records WHERE gnrc_name = 'SEMAGLUTIDE')
SELECT analysis, rank::INTEGER AS rank, metric, brnd_name, prscrbr_npi, prscrbr_last_org_name, prscrbr_state_abrvtn, value
FROM (
    WITH staged_records AS (FROM loaded), brands AS (
        SELECT row_number() OVER (ORDER BY total_cost DESC NULLS LAST, brnd_name NULLS LAST) AS rank,
               brnd_name, COLUMNS('^(num|total)_')::DECIMAL(28, 2)
        FROM (${brand_breakdown})
    ), top_records AS (
        SELECT row_number() OVER (
                   ORDER BY tot_clms DESC NULLS LAST, prscrbr_npi, prscrbr_last_org_name, prscrbr_state_abrvtn, tot_drug_cst
               ) AS rank,
               COLUMNS('^prscrbr_'), COLUMNS('^tot_')::DECIMAL(28, 2)
        FROM (${top_records_by_claims})
    )
    SELECT 'overview' AS analysis, 1 AS rank, *
    FROM (SELECT COLUMNS(*)::DECIMAL(28, 2) FROM (${dataset_overview}))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
    UNION ALL BY NAME
    SELECT 'cost_per_claim' AS analysis, 1 AS rank, 'avg_cost_per_claim' AS metric,
           avg_cost_per_claim::DECIMAL(28, 2) AS value
    FROM (${avg_cost_per_claim})
    UNION ALL BY NAME
    SELECT 'brands' AS analysis, *
    FROM brands UNPIVOT INCLUDE NULLS (value FOR metric IN (num_records, total_claims, total_cost))
    UNION ALL BY NAME
    SELECT 'top_records' AS analysis, *
    FROM top_records UNPIVOT INCLUDE NULLS (value FOR metric IN (tot_clms, tot_drug_cst))
)
