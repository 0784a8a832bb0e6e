SELECT ${record_fields}, data_year, is_suppressed, revision_id, published_at
FROM (${winning_revisions})
WHERE NOT withdrawn
