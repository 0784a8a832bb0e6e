-- Each drug once per prescriber and year.
SELECT DISTINCT prscrbr_npi || '/' || data_year AS basket, gnrc_name AS drug
FROM staged_records
WHERE prscrbr_npi <> '' AND gnrc_name <> ''
