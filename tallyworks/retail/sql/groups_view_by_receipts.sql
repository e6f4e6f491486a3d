-- uses: groups_view, group_margin_by_transactions
SELECT g.* REPLACE (latest.group_margin AS group_margin)
FROM groups_view g
JOIN group_margin_by_transactions latest USING (customer_id, group_id)
