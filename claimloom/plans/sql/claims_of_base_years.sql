-- Each prescriber's claims of each drug in the last two years, beside those of the year after.
SELECT prscrbr_npi, gnrc_name, data_year AS base_year, sum(tot_clms)::BIGINT AS claims,
       max(claims) OVER (
           PARTITION BY prscrbr_npi, gnrc_name ORDER BY data_year RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING
       ) AS next_claims
FROM (${attributed_claims})
WHERE gnrc_name <> ''
GROUP BY prscrbr_npi, gnrc_name, data_year
QUALIFY data_year >= max(data_year) OVER () - 1
