-- The good page with the highest id at each offset of each run.
SELECT * FROM (${good_pages})
QUALIFY page_id = max(page_id) OVER (PARTITION BY run_id, page_offset)
