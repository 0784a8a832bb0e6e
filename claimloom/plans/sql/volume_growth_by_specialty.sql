SELECT *, claims - previous_claims AS claims_change,
       claims_change / nullif(sum(claims_change) OVER (PARTITION BY gnrc_name, data_year), 0) AS share_of_change
FROM (
    SELECT gnrc_name, year AS data_year, prscrbr_type,
           sum(if(data_year = year, tot_clms, 0))::BIGINT AS claims,
           sum(if(data_year = year, 0, tot_clms))::BIGINT AS previous_claims
    FROM (${exclude_suppressed}) JOIN (${comparable_years}) ON data_year IN (year, year - 1)
    WHERE tot_clms IS NOT NULL
    GROUP BY gnrc_name, year, prscrbr_type
)
