SELECT pct_suppressed FROM (${dataset_overview})
