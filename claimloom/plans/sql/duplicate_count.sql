SELECT data_year, raw_rows, raw_rows - distinct_rows AS exact_duplicates,
       clean_rows, raw_rows - clean_rows AS duplicates_dropped
FROM (SELECT data_year, count(*) AS raw_rows FROM source_records GROUP BY ALL)
JOIN (SELECT data_year, count(*) AS distinct_rows FROM (${drop_exact_duplicates}) GROUP BY ALL) USING (data_year)
JOIN (SELECT data_year, count(*) AS clean_rows FROM (${clean_records}) GROUP BY ALL) USING (data_year)
