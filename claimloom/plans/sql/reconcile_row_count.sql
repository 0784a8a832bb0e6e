SELECT 210621::BIGINT AS expected, count(*) AS actual, expected = actual AS matches FROM staged_records
