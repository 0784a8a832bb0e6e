SELECT gnrc_name, prscrbr_type, total_claims,
       total_claims / sum(total_claims) OVER drug AS share_of_drug,
       total_claims / sum(total_claims) OVER (PARTITION BY prscrbr_type) AS share_of_type,
       share_of_type * sum(total_claims) OVER () / sum(total_claims) OVER drug AS lift,
       (rank() OVER (drug ORDER BY total_claims DESC))::INTEGER AS volume_rank
FROM (SELECT gnrc_name, prscrbr_type, ${record_totals} FROM (${exclude_suppressed}) WHERE tot_clms > 0 GROUP BY ALL)
WINDOW drug AS (PARTITION BY gnrc_name)
