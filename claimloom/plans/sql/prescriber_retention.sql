WITH uses AS (
    SELECT gnrc_name, prscrbr_npi, year, bool_or(data_year = year) AS now,
           bool_or(data_year = year - 1) AS last_year, bool_or(data_year < year - 1) AS earlier
    FROM staged_records JOIN (${comparable_years}) ON data_year <= year
    WHERE prscrbr_npi <> '' AND gnrc_name <> ''
    GROUP BY ALL
)
SELECT gnrc_name, year AS data_year,
       count(*) FILTER (now AND last_year) AS continuing,
       count(*) FILTER (now AND NOT last_year AND earlier) AS won_back,
       count(*) FILTER (now AND NOT last_year AND NOT earlier) AS first_time,
       count(*) FILTER (last_year AND NOT now) AS lapsed
FROM uses
WHERE now OR last_year
GROUP BY ALL
