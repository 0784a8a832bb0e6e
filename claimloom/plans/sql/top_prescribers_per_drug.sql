SELECT gnrc_name, (row_number() OVER (drug ORDER BY total_claims DESC, prscrbr_npi))::INTEGER AS rank,
       prscrbr_npi, total_claims, total_cost, total_claims / sum(total_claims) OVER drug AS claim_share
FROM (SELECT gnrc_name, prscrbr_npi, ${record_totals} FROM (${attributed_claims}) GROUP BY ALL)
WINDOW drug AS (PARTITION BY gnrc_name)
QUALIFY rank <= 10
