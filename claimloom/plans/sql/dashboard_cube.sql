SELECT gnrc_name, grouping(prscrbr_state_abrvtn, prscrbr_type, brnd_name)::INTEGER AS rolled_up,
       prscrbr_state_abrvtn, prscrbr_type, brnd_name,
       count(*) AS num_records, count(DISTINCT prscrbr_npi) AS prescribers, ${visible_totals}
FROM (${exclude_suppressed})
GROUP BY gnrc_name, CUBE (prscrbr_state_abrvtn, prscrbr_type, brnd_name)
