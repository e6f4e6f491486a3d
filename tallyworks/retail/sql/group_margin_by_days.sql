-- uses: groups_view
SELECT customer_id, group_id, group_margin FROM groups_view
