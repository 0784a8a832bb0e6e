-- The pages that a run passes from offset 0 until a gap or its first short page.
WITH RECURSIVE pages AS MATERIALIZED (
    SELECT page_id, run_id, page_offset, fetched_at, records, page_size
    FROM (${latest_pages}) JOIN extract_runs USING (run_id)
    WHERE page_size >= 1
), walk AS (
    SELECT * FROM pages WHERE page_offset = 0
    UNION ALL
    SELECT pages.*
    FROM walk JOIN pages ON pages.run_id = walk.run_id AND pages.page_offset = walk.page_offset + walk.page_size
    WHERE walk.records >= walk.page_size
)
SELECT *, bool_or(records < page_size) OVER (PARTITION BY run_id) AS complete FROM walk
