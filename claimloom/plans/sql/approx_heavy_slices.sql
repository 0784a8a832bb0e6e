SELECT filter_field, filter_value, count(*) AS approx_rows
FROM (${record_filters})
WHERE filter_field LIKE 'prscrbr%' OR filter_field IN ('brnd_name', 'gnrc_name')
GROUP BY ALL
HAVING 100 * count(*) >= (SELECT count(*) FROM source_records)
