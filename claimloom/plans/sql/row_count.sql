SELECT total_rows AS row_count FROM (${dataset_overview})
