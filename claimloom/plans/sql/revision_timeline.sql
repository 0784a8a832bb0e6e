WITH raw AS (SELECT DISTINCT * FROM record_revisions)
SELECT prscrbr_npi, brnd_name, gnrc_name, data_year, published_at, revision_id, withdrawn,
       lead(published_at) OVER in_order AS superseded_at,
       lead(revision_id) OVER in_order AS superseded_by
FROM (${normalized_rows})
WHERE prscrbr_npi <> '' AND brnd_name <> '' AND gnrc_name <> ''
WINDOW in_order AS (PARTITION BY prscrbr_npi, brnd_name, gnrc_name, data_year ORDER BY published_at, revision_id)
