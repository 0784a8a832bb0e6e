WITH items AS (SELECT *, count(*) OVER (PARTITION BY drug) AS baskets FROM (${basket_items}))
SELECT a.drug AS drug_a, b.drug AS drug_b, count(*) AS baskets_both, a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.baskets * b.baskets) AS lift
FROM items AS a JOIN items AS b ON a.basket = b.basket AND a.drug < b.drug
GROUP BY a.drug, b.drug, a.baskets, b.baskets
