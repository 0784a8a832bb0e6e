WITH winners AS (${winning_revisions})
SELECT *, NULL::BIGINT AS revision_id
FROM staged_records ANTI JOIN winners USING (prscrbr_npi, brnd_name, gnrc_name, data_year)
UNION ALL
SELECT ${record_fields}, data_year, is_suppressed, revision_id FROM winners WHERE NOT withdrawn
