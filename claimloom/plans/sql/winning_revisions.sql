-- The latest clean revision of each whole record key.
WITH raw AS (SELECT * FROM record_revisions)
SELECT * FROM (${normalized_rows})
WHERE prscrbr_npi <> '' AND brnd_name <> '' AND gnrc_name <> ''
QUALIFY row_number() OVER (
    PARTITION BY prscrbr_npi, brnd_name, gnrc_name, data_year ORDER BY published_at DESC, revision_id DESC
) = 1
