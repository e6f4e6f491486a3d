-- uses: groups_view
SELECT customer_id, group_id, group_average_discount FROM groups_view
