-- The rows of "raw" with their measures parsed.
SELECT COLUMNS(lambda c: c NOT LIKE '%tot_%'),
       CASE WHEN TRY_CAST(COLUMNS('(clms|suply|benes)$') AS DECIMAL(38, 18)) % 1 = 0
            THEN TRY_CAST(TRY_CAST(COLUMNS('(clms|suply|benes)$') AS DECIMAL(38, 18)) AS BIGINT)
       END,
       TRY_CAST(COLUMNS('(fills|cst)$') AS DECIMAL(18, 2))
FROM (
    SELECT COLUMNS(lambda c: c NOT LIKE '%tot_%'),
           regexp_extract(COLUMNS('tot_'), '^[\t-\r ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r ]*$', 1)
    FROM raw
)
