SELECT * FROM staged_records WHERE NOT is_suppressed
