-- uses: groups_view
SELECT customer_id, group_id, group_churn_rate FROM groups_view
