WITH raw AS (
    SELECT * FROM source_records
), measures AS (
    UNPIVOT (SELECT data_year, COLUMNS('_flag'), COLUMNS('ge65_tot_') IS NULL FROM (${parsed_rows}))
    ON COLUMNS('ge65_tot_') INTO NAME column_name VALUE missing
)
SELECT data_year, column_name,
       count(*) FILTER (NOT flagged AND NOT missing) AS shown,
       count(*) FILTER (flagged AND missing) AS hidden,
       count(*) FILTER (missing) - hidden AS missing_without_flag,
       count(*) FILTER (flagged) - hidden AS shown_despite_flag
FROM (
    SELECT *,
           coalesce(if(column_name = 'ge65_tot_benes', ge65_bene_sprsn_flag, ge65_sprsn_flag), '') IN ('*', '#')
               AS flagged
    FROM measures
)
GROUP BY data_year, column_name
