WITH cells AS (
    SELECT *, sum(total_cost) OVER peers / sum(total_claims) OVER peers AS peer_rate
    FROM (
        SELECT prscrbr_npi, data_year, gnrc_name, prscrbr_type, ${record_totals}
        FROM (${priced_records})
        WHERE prscrbr_npi <> ''
        GROUP BY ALL
    )
    WINDOW peers AS (
        PARTITION BY data_year, gnrc_name, prscrbr_type
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT prscrbr_npi, data_year, count(*) AS cells, sum(total_cost)::DECIMAL(28, 2) AS actual_cost,
       sum(total_claims * peer_rate) AS expected_cost, actual_cost / expected_cost AS cost_ratio
FROM cells
WHERE peer_rate IS NOT NULL
GROUP BY prscrbr_npi, data_year
