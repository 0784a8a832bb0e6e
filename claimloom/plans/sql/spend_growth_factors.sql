WITH yearly AS (
    SELECT gnrc_name, data_year, count(DISTINCT prscrbr_npi) AS prescribers, ${record_totals}
    FROM (${priced_records})
    WHERE prscrbr_npi <> ''
    GROUP BY ALL
)
SELECT now.gnrc_name, now.data_year,
       now.total_cost / earlier.total_cost AS cost_factor,
       now.prescribers / earlier.prescribers AS prescriber_factor,
       now.total_claims / earlier.total_claims / prescriber_factor AS intensity_factor,
       cost_factor / prescriber_factor / intensity_factor AS price_factor
FROM yearly AS now
JOIN yearly AS earlier
    ON earlier.gnrc_name IS NOT DISTINCT FROM now.gnrc_name AND earlier.data_year = now.data_year - 1
