SELECT * FROM (${claims_by_type}) ORDER BY total_claims DESC NULLS LAST, prscrbr_type NULLS LAST LIMIT 5
