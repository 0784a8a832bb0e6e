WITH versions AS (
    SELECT * FROM (
        SELECT prscrbr_npi, data_year, prscrbr_state_abrvtn, prscrbr_type, count(*) AS n
        FROM staged_records
        WHERE prscrbr_npi <> ''
        GROUP BY ALL
    )
    QUALIFY row_number() OVER (
        PARTITION BY prscrbr_npi, data_year ORDER BY n DESC, prscrbr_state_abrvtn NULLS LAST, prscrbr_type NULLS LAST
    ) = 1
), changes AS (
    SELECT *,
           lag((data_year + 1, prscrbr_state_abrvtn, prscrbr_type)) OVER (PARTITION BY prscrbr_npi ORDER BY data_year)
               IS DISTINCT FROM (data_year, prscrbr_state_abrvtn, prscrbr_type) AS starts
    FROM versions
)
SELECT prscrbr_npi, from_year, max(data_year) AS to_year, prscrbr_state_abrvtn, prscrbr_type,
       max(data_year) = (SELECT max(data_year) FROM staged_records) AS is_current
FROM (
    SELECT *, max(if(starts, data_year, NULL)) OVER (PARTITION BY prscrbr_npi ORDER BY data_year) AS from_year
    FROM changes
)
GROUP BY prscrbr_npi, from_year, prscrbr_state_abrvtn, prscrbr_type
