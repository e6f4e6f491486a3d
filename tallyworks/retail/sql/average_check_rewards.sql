-- The group and discount that reward a larger average receipt.
-- uses: groups_view, group_discounts, group_names
SELECT customer_id, group_id, group_name, coalesce(depth_to_nearest, 0) AS offer_discount_depth
FROM groups_view
LEFT JOIN group_discounts USING (customer_id, group_id)
JOIN group_names USING (group_id)
WHERE group_churn_rate < 25 AND group_discount_share < 16 AND 0.6 * group_margin > offer_discount_depth
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY group_affinity_index DESC, group_id) = 1
