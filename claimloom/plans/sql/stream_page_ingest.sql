WITH raw AS (SELECT ${record_fields}, data_year FROM (${json_pages_scan}) JOIN extract_runs USING (run_id))
${cleaned_rows}
