WITH raw AS (
    SELECT * FROM source_records
), outcomes AS (
    SELECT data_year, 'all' AS outcome, count(coalesce(COLUMNS('tot_'), '')) FROM raw GROUP BY 1
    UNION ALL BY NAME
    SELECT data_year, 'null' AS outcome, count(*) - count(COLUMNS('tot_')) FROM raw GROUP BY 1
    UNION ALL BY NAME
    SELECT data_year, 'blank' AS outcome, count(nullif(regexp_full_match(COLUMNS('tot_'), '[\t-\r ]*'), false))
    FROM raw GROUP BY 1
    UNION ALL BY NAME
    SELECT data_year, 'parsed' AS outcome, count(COLUMNS('tot_')) FROM (${parsed_rows}) GROUP BY 1
)
SELECT data_year, column_name,
       max(n) FILTER (outcome = 'null') AS null_rows,
       max(n) FILTER (outcome = 'blank') AS blank_rows,
       max(n) FILTER (outcome = 'parsed') AS parsed_rows,
       sum(if(outcome = 'all', n, -n))::BIGINT AS lost_rows
FROM (UNPIVOT outcomes ON COLUMNS('tot_') INTO NAME column_name VALUE n)
GROUP BY ALL
