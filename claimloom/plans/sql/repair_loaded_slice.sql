WITH sizes AS (
    SELECT data_year, prscrbr_state_abrvtn,
           count(*) FILTER (side = 'target') AS rows_before, count(*) FILTER (side = 'source') AS rows_after
    FROM (${extract_and_load})
    GROUP BY ALL
), faults AS (
    ${reconcile_rows}
)
SELECT data_year, prscrbr_state_abrvtn,
       CASE WHEN rows_before = 0 THEN 'added'
            WHEN rows_after = 0 THEN 'removed'
            WHEN EXISTS (
                FROM faults
                WHERE faults.data_year = sizes.data_year
                  AND faults.prscrbr_state_abrvtn IS NOT DISTINCT FROM sizes.prscrbr_state_abrvtn
            ) THEN 'replaced'
            ELSE 'kept'
       END AS action,
       rows_before, rows_after
FROM sizes
