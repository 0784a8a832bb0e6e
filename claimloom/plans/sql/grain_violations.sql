WITH keys AS (
    SELECT prscrbr_npi, brnd_name, gnrc_name, data_year, count(*) AS versions,
           list(to_json(cleaned)) AS forms, min(tot_clms) AS min_claims, max(tot_clms) AS max_claims
    FROM (SELECT * EXCLUDE is_suppressed FROM (${clean_records})) AS cleaned
    WHERE prscrbr_npi <> '' AND brnd_name <> '' AND gnrc_name <> ''
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT prscrbr_npi, brnd_name, gnrc_name, data_year, versions,
       array_to_string(
           [field FOR field IN json_keys(forms[1])
            IF list_bool_or([(form ->> field) IS DISTINCT FROM (forms[1] ->> field) FOR form IN forms])],
           ','
       ) AS differing_columns,
       min_claims, max_claims
FROM keys
