WITH raw AS (FROM record_revisions), cleaned AS (SELECT DISTINCT * FROM (${normalized_rows})),
stored AS (
    SELECT column_name, row_number() OVER () AS position FROM (DESCRIBE record_revisions)
), before AS (
    UNPIVOT (SELECT {kind: typeof(any_value(COLUMNS(*))), nulls: count(*) - count(COLUMNS(*))} AS '\0' FROM raw)
    ON COLUMNS(*) INTO NAME column_name VALUE before
), after AS (
    UNPIVOT (SELECT {kind: typeof(any_value(COLUMNS(*))), nulls: count(*) - count(COLUMNS(*))} AS '\0' FROM cleaned)
    ON COLUMNS(*) INTO NAME column_name VALUE after
), type_names AS (
    SELECT MAP {'VARCHAR': 'string', 'INTEGER': 'int', 'TIMESTAMP WITH TIME ZONE': 'timestamp'} AS spelt
)
SELECT column_name,
       coalesce(position, count(*) OVER ())::INTEGER AS position,
       CASE WHEN column_name = 'is_suppressed' THEN 'derived'
            WHEN column_name NOT IN (SELECT column_name FROM (DESCRIBE source_records)) THEN 'unlisted'
            WHEN column_name LIKE '%tot_%' THEN 'parsed'
            WHEN column_name LIKE '%_name' THEN 'standardised'
            ELSE 'kept'
       END AS treatment,
       coalesce(spelt[before.kind], lower(before.kind)) AS raw_type,
       coalesce(spelt[after.kind], lower(after.kind)) AS clean_type,
       (SELECT count(*) FROM raw) AS raw_rows, before.nulls AS raw_nulls,
       (SELECT count(*) FROM cleaned) AS clean_rows, after.nulls AS clean_nulls
FROM after LEFT JOIN before USING (column_name) LEFT JOIN stored USING (column_name), type_names
