WITH leaders AS (
    SELECT prscrbr_npi, gnrc_name, data_year, first(brnd_name ORDER BY total_claims DESC, brnd_name) AS brand
    FROM (
        SELECT prscrbr_npi, gnrc_name, data_year, brnd_name, ${record_totals} FROM (${attributed_claims}) GROUP BY ALL
    )
    WHERE brnd_name <> '' AND gnrc_name <> ''
    GROUP BY ALL
)
SELECT *, prescribers / sum(prescribers) OVER (PARTITION BY gnrc_name, data_year, from_brand) AS share
FROM (
    SELECT gnrc_name, now.data_year, earlier.brand AS from_brand, now.brand AS to_brand, count(*) AS prescribers
    FROM leaders AS now JOIN leaders AS earlier USING (prscrbr_npi, gnrc_name)
    WHERE earlier.data_year = now.data_year - 1
    GROUP BY ALL
)
