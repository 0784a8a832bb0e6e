-- Prescribers without the tracked drug in the last two years, and whether they had it in the year after.
WITH years AS (
    SELECT prscrbr_npi, data_year, count(*) FILTER (gnrc_name = 'SEMAGLUTIDE') > 0 AS prescribes,
           max(data_year) OVER () AS latest
    FROM staged_records
    WHERE prscrbr_npi <> ''
    GROUP BY prscrbr_npi, data_year
)
SELECT base.prscrbr_npi, base.data_year AS base_year,
       if(base.data_year = base.latest, NULL, coalesce(later.prescribes, false)) AS adopted
FROM years AS base
LEFT JOIN years AS later ON later.prscrbr_npi = base.prscrbr_npi AND later.data_year = base.data_year + 1
WHERE NOT base.prescribes AND base.data_year >= base.latest - 1
