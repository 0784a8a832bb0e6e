-- The distinct clean records of "raw".
SELECT DISTINCT ${record_fields}, data_year, is_suppressed FROM (${normalized_rows})
