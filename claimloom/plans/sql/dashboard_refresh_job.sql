WITH bars AS (
    SELECT *,
           unnest(['cost_by_state', 'claims_by_type', 'brand_claim_share']) AS chart,
           unnest([prscrbr_state_abrvtn, prscrbr_type, brnd_name]) AS label,
           sum(tot_clms) OVER (PARTITION BY gnrc_name) AS drug_claims
    FROM staged_records
    WHERE NOT is_suppressed
)
SELECT gnrc_name, chart, label, ${record_totals}, 100 * sum(tot_clms) / nullif(max(drug_claims), 0) AS pct_claims
FROM bars
GROUP BY ALL
