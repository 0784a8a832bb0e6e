WITH raw AS (
    SELECT ${record_fields}, data_year
    FROM (${json_pages_scan}) JOIN extract_runs USING (run_id)
    WHERE filter_field = 'gnrc_name' AND filter_value = 'Semaglutide'
      AND page_id IN (SELECT page_id FROM (${followed_pages}) WHERE complete)
)
${cleaned_rows}
