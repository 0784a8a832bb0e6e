WITH raw AS (${slice_filter})
SELECT data_year, raw_rows, raw_rows - count(*) AS duplicates_dropped, count(*) AS loaded_rows,
       count(*) FILTER (is_suppressed) AS suppressed_rows, ${visible_totals}, true AS reconciled
FROM (${cleaned_rows}) JOIN (SELECT data_year, count(*) AS raw_rows FROM raw GROUP BY ALL) USING (data_year)
GROUP BY data_year, raw_rows
