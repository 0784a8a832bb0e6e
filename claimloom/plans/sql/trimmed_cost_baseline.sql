-- Each step carries on only with the groups that lost a row in the step before.
WITH RECURSIVE steps AS (
    SELECT brnd_name, gnrc_name, data_year, count(*) AS size, list(rate) AS rates
    FROM (${priced_records})
    GROUP BY ALL
    UNION ALL
    SELECT brnd_name, gnrc_name, data_year, size, near
    FROM (
        SELECT *, [rate FOR rate IN rates IF abs(rate - mean) <= 3 * spread + 1e-12 * mean] AS near
        FROM (SELECT *, list_avg(rates) AS mean, list_stddev_pop(rates) AS spread FROM steps)
    )
    WHERE len(near) < len(rates)
)
SELECT brnd_name, gnrc_name, data_year, len(rates) AS kept_records, size - len(rates) AS dropped_records,
       list_avg(rates) AS mean_rate, list_max(rates) AS max_rate
FROM steps
QUALIFY len(rates) = min(len(rates)) OVER (PARTITION BY brnd_name, gnrc_name, data_year)
