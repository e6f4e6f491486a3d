-- uses: groups_view
SELECT customer_id, group_id, group_discount_share FROM groups_view
