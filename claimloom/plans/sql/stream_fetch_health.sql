SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS window_start,
       count(*) AS requests,
       count(*) FILTER (http_status IS NULL) AS timeouts,
       count(*) FILTER (http_status <> 200) AS http_errors,
       count(records) AS good_pages,
       count(*) FILTER (http_status = 200 AND records IS NULL) AS bad_bodies,
       coalesce(sum(records), 0)::BIGINT AS records
FROM (SELECT DISTINCT page_id, fetched_at, http_status FROM api_pages)
LEFT JOIN (SELECT page_id, records FROM (${good_pages})) USING (page_id)
GROUP BY ALL
