WITH raw AS (SELECT * FROM source_records)
${cleaned_rows}
