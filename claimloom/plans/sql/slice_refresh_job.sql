WITH fetched AS (
    SELECT *
    FROM (${json_pages_scan}) JOIN extract_runs USING (run_id)
    WHERE page_id IN (SELECT page_id FROM (${followed_pages}) WHERE complete)
), filters AS (
    SELECT page_id, position, filter_field, filter_value FROM fetched
    UNION ALL
    FROM (
        UNPIVOT (SELECT page_id, position, ${record_fields} FROM fetched)
        ON COLUMNS(* EXCLUDE (page_id, position)) INTO NAME filter_field VALUE filter_value
    )
), displaced AS (
    SELECT page_id, position
    FROM fetched AS own
    JOIN filters USING (page_id, position)
    JOIN (FROM extract_runs SEMI JOIN fetched USING (run_id)) AS later
      ON (later.data_year, later.filter_field, later.filter_value) = (own.data_year, filters.filter_field, filters.filter_value)
    WHERE (later.started_at, later.run_id) > (own.started_at, own.run_id)
), raw AS (
    SELECT ${record_fields}, data_year, run_id FROM fetched ANTI JOIN displaced USING (page_id, position)
)
SELECT DISTINCT ${record_fields}, data_year, is_suppressed, run_id FROM (${normalized_rows})
