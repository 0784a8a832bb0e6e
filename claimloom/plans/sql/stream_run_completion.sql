SELECT run_id, count(*) AS pages, sum(records)::BIGINT AS records, max(fetched_at) AS completed_at,
       sum(records) = 0 AS is_empty
FROM (${followed_pages})
WHERE complete
GROUP BY ALL
