-- The lines that have a purchase, a product group and a price in force.
-- uses: purchases, clean_lines, prices_in_force
SELECT l.*, p.customer_id, p.day, p.store_id, g.group_id, f.purchase_price
FROM clean_lines l
JOIN purchases p USING (transaction_id)
JOIN product_grid g USING (sku_id)
JOIN prices_in_force f USING (store_id, sku_id)
WHERE g.group_id IS NOT NULL
