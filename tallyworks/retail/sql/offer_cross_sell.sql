-- uses: groups_view, group_discounts, purchase_periods, primary_store, prices_in_force
-- uses: counted_lines
WITH shelves AS (
    SELECT *, retail_price - purchase_price AS markup
    FROM prices_in_force
    JOIN product_grid USING (sku_id)
    QUALIFY markup = max(markup) OVER (PARTITION BY store_id, group_id)
), favourites AS (
    SELECT customer_id, g.group_id, p.primary_store AS store_id, depth_rounded_up
    FROM groups_view g
    JOIN group_discounts USING (customer_id, group_id)
    JOIN primary_store p USING (customer_id)
    SEMI JOIN shelves s ON s.store_id = p.primary_store AND s.group_id = g.group_id
    WHERE group_minimum_discount > 0 AND group_churn_rate <= 0.5 AND group_stability_index < 1
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY group_affinity_index DESC, g.group_id
    ) <= 100
), tried AS (
    SELECT customer_id, sku_id, count(DISTINCT transaction_id) AS sku_receipts
    FROM counted_lines
    GROUP BY ALL
)
SELECT customer_id, sku_id, sku_name, depth_rounded_up AS offer_discount_depth
FROM favourites
JOIN shelves USING (store_id, group_id)
JOIN tried USING (customer_id, sku_id)
JOIN purchase_periods USING (customer_id, group_id)
WHERE retail_price > 0
  AND 500 * markup >= depth_rounded_up * retail_price
  AND sku_receipts <= group_purchase
