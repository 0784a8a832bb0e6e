-- Whole cents are computed in integers, so that halves go away from zero exactly.
SELECT sign(cents) * sign(claims) * ((2 * abs(cents) + abs(claims)) // (2 * abs(claims))) / 100 AS avg_cost_per_claim
FROM (
    SELECT (100 * total_drug_cost)::HUGEINT AS cents, nullif(total_claims, 0) AS claims
    FROM (${total_cost_and_claims})
)
