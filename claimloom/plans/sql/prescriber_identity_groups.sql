WITH RECURSIVE identities AS (
    SELECT DISTINCT prscrbr_npi AS id,
           [prscrbr_last_org_name, prscrbr_first_name, prscrbr_city, prscrbr_state_abrvtn] AS identity
    FROM staged_records
    WHERE COLUMNS('^prscrbr_(npi|last|first|city|state)') <> ''
), links AS (
    SELECT DISTINCT one.id, other.id AS neighbour FROM identities AS one JOIN identities AS other USING (identity)
), reach AS (
    SELECT prscrbr_npi, prscrbr_npi AS id FROM staged_records WHERE prscrbr_npi <> ''
    UNION
    SELECT prscrbr_npi, neighbour FROM reach JOIN links USING (id)
)
SELECT prscrbr_npi, min(id) AS group_npi, count(*) AS group_size FROM reach GROUP BY ALL
