-- Each response once whose status is 200 and whose body is a JSON array of objects.
SELECT *, len(elements) AS records
FROM (
    SELECT DISTINCT page_id, run_id, page_offset, fetched_at,
           json_type(TRY_CAST(body AS JSON)) AS kind,
           json_extract(TRY_CAST(body AS JSON), '$[*]') AS elements
    FROM api_pages
    WHERE http_status = 200
)
WHERE kind = 'ARRAY' AND len(list_filter(elements, lambda element: json_type(element) <> 'OBJECT')) = 0
