-- The rows of "raw" with measures parsed, names standardised and the suppression flag.
SELECT COLUMNS(lambda c: c NOT LIKE '%_name'), ${standard_names}, tot_clms IS NULL AS is_suppressed
FROM (${parsed_rows})
