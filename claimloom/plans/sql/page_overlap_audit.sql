WITH used AS (
    ${latest_pages}
), distinct_records AS (
    SELECT run_id, count(DISTINCT page_offset) AS offsets
    FROM (${json_pages_scan})
    WHERE page_id IN (SELECT page_id FROM used)
    GROUP BY run_id, ${record_fields}
)
SELECT run_id, pages, records,
       count(offsets) AS distinct_records, count(*) FILTER (offsets > 1) AS overlapping_records
FROM (SELECT run_id, count(*) AS pages, sum(records)::BIGINT AS records FROM used GROUP BY ALL)
LEFT JOIN distinct_records USING (run_id)
GROUP BY ALL
