SELECT prscrbr_npi, total_claims, row_number() OVER by_claims AS position,
       (sum(total_claims) OVER by_claims)::BIGINT AS cumulative_claims,
       cumulative_claims / sum(total_claims) OVER () AS cumulative_share
FROM (SELECT prscrbr_npi, ${record_totals} FROM (${attributed_claims}) GROUP BY ALL)
WINDOW by_claims AS (ORDER BY total_claims DESC, prscrbr_npi)
