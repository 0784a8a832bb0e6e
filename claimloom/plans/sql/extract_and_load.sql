-- The tracked drug's staged records and the loaded table, each marked with its side.
SELECT *, 'source' AS side FROM staged_records WHERE gnrc_name = 'SEMAGLUTIDE'
UNION ALL
SELECT *, 'target' FROM loaded_slice
