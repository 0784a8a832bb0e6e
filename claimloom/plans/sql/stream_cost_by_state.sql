SELECT data_year, prscrbr_state_abrvtn, ${record_totals}
FROM (${merge_revisions_job})
WHERE NOT is_suppressed
GROUP BY ALL
