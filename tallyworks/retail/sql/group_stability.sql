-- uses: groups_view
SELECT customer_id, group_id, group_stability_index FROM groups_view
