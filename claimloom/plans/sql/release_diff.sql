WITH loaded AS (
    SELECT {data_year: data_year, gnrc_name: gnrc_name, npi: prscrbr_npi, brand: brnd_name} AS key, ${visible_totals}
    FROM staged_records
    WHERE data_year IN (SELECT data_year FROM source_records)
    GROUP BY ALL
), restated AS (
    SELECT {data_year: data_year, gnrc_name: gnrc_name, npi: prscrbr_npi, brand: brnd_name} AS key, ${visible_totals}
    FROM (${clean_records})
    WHERE data_year IN (SELECT data_year FROM staged_records)
    GROUP BY ALL
), compared AS (
    SELECT coalesce(loaded.key, restated.key) AS key,
           loaded.total_claims AS old_claims,
           restated.total_claims AS new_claims,
           CASE WHEN loaded.key IS NULL THEN 'added'
                WHEN restated.key IS NULL THEN 'removed'
                WHEN old_claims IS DISTINCT FROM new_claims THEN 'changed'
                ELSE 'same'
           END AS outcome
    FROM loaded FULL JOIN restated ON loaded.key IS NOT DISTINCT FROM restated.key
)
SELECT key.data_year, key.gnrc_name,
       count(*) FILTER (outcome = 'added') AS keys_added,
       count(*) FILTER (outcome = 'removed') AS keys_removed,
       count(*) FILTER (outcome = 'changed') AS keys_changed,
       count(*) FILTER (outcome = 'same') AS keys_same,
       sum(old_claims)::BIGINT AS old_claims,
       sum(new_claims)::BIGINT AS new_claims
FROM compared
GROUP BY ALL
