SELECT brnd_name, ${record_totals}
FROM (${exclude_suppressed})
GROUP BY ALL
ORDER BY total_cost DESC NULLS LAST, brnd_name NULLS LAST
