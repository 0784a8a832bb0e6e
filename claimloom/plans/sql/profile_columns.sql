SELECT column_name, position, data_type, is_suppression_flag, row_count,
       count(*) FILTER (filter_value = '') AS empty_count,
       count(DISTINCT filter_value) AS distinct_values,
       max(length(filter_value))::INTEGER AS max_length
FROM (${profile_schema}) LEFT JOIN (${record_filters}) ON column_name = filter_field
WHERE data_type = 'string'
GROUP BY ALL
