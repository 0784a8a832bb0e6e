WITH ranked AS (
    SELECT gnrc_name, data_year, total_claims AS claims,
           row_number() OVER largest_first AS place,
           sum(total_claims) OVER largest_first AS so_far,
           list(total_claims) OVER (PARTITION BY gnrc_name, data_year) AS everyone
    FROM (SELECT gnrc_name, data_year, prscrbr_npi, ${record_totals} FROM (${attributed_claims}) GROUP BY ALL)
    WINDOW largest_first AS (PARTITION BY gnrc_name, data_year ORDER BY total_claims DESC, prscrbr_npi)
)
SELECT gnrc_name, data_year, count(*) AS prescribers, sum(claims)::BIGINT AS total_claims,
       sum(claims) FILTER (place <= ceil(len(everyone) / 10)) / sum(claims) AS top_tenth_share,
       min(place) FILTER (2 * so_far >= list_sum(everyone)) AS prescribers_for_half,
       sum(list_sum([abs(claims - other) FOR other IN everyone])) / (2 * count(*) * sum(claims)) AS gini
FROM ranked
GROUP BY ALL
