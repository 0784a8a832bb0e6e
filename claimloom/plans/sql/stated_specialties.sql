-- Each prescriber's most frequent specialty, and whether the prescriber is held out from training.
SELECT prscrbr_npi,
       first(prscrbr_type ORDER BY n DESC, prscrbr_type) FILTER (prscrbr_type <> '') AS stated_type,
       prscrbr_npi[-1] IN ('0', '5') AS held_out
FROM (SELECT prscrbr_npi, prscrbr_type, count(*) AS n FROM staged_records WHERE prscrbr_npi <> '' GROUP BY ALL)
GROUP BY prscrbr_npi
