SELECT * EXCLUDE side,
       count(*) FILTER (side = 'source') AS source_copies,
       count(*) FILTER (side = 'target') AS target_copies
FROM (${extract_and_load})
GROUP BY ALL
HAVING source_copies <> target_copies
