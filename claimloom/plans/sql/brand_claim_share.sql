SELECT brnd_name, total_claims,
       sign(total_claims) * sign(everyone) * ((20000 * abs(total_claims) + abs(everyone)) // (2 * abs(everyone))) / 100
           AS pct_claims
FROM (SELECT *, nullif(sum(total_claims) OVER (), 0) AS everyone FROM (${brand_breakdown}))
