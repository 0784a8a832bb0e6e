WITH RECURSIVE items AS (
    SELECT *, count(DISTINCT basket) OVER () AS all_baskets FROM (${basket_items})
), frequent AS (
    SELECT basket, [drug] AS drugs, all_baskets FROM items
    UNION ALL
    SELECT basket, list_append(drugs, drug), items.all_baskets
    FROM frequent JOIN items USING (basket)
    WHERE drug > drugs[-1] AND len(drugs) < 4
    QUALIFY count(*) OVER (PARTITION BY drugs, drug) >= greatest(4, items.all_baskets / 200)
)
SELECT drugs[1] AS drug_1, drugs[2] AS drug_2, drugs[3] AS drug_3, drugs[4] AS drug_4,
       count(*) AS baskets, count(*) / max(all_baskets) AS support
FROM frequent
WHERE len(drugs) >= 3
GROUP BY ALL
