WITH progress AS (
    SELECT run_id, complete, count(*) AS pages, sum(records)::BIGINT AS records
    FROM (${followed_pages})
    GROUP BY ALL
), failures AS (
    SELECT run_id, count(DISTINCT page_id) AS failed
    FROM api_pages ANTI JOIN (${good_pages}) USING (page_id)
    GROUP BY ALL
)
SELECT run_id,
       CASE WHEN complete THEN 'complete'
            WHEN run_id IN (SELECT run_id FROM api_pages) THEN 'incomplete'
            ELSE 'not_started'
       END AS status,
       coalesce(pages, 0) AS pages_done,
       coalesce(records, 0) AS records_done,
       if(complete, NULL, coalesce(pages, 0) * page_size) AS resume_offset,
       coalesce(failed, 0) AS failed_requests
FROM extract_runs LEFT JOIN progress USING (run_id) LEFT JOIN failures USING (run_id)
