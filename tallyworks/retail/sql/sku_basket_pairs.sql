-- uses: clean_lines
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY sku_id) AS baskets
    FROM (SELECT DISTINCT transaction_id, sku_id FROM clean_lines JOIN product_grid USING (sku_id))
    WHERE transaction_id IS NOT NULL
)
SELECT
    a.sku_id AS sku_a,
    b.sku_id AS sku_b,
    count(*) AS together,
    a.baskets AS baskets_a,
    b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT transaction_id) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a
JOIN items b ON a.transaction_id = b.transaction_id AND a.sku_id < b.sku_id
GROUP BY a.sku_id, b.sku_id, a.baskets, b.baskets
HAVING count(*) >= 3
