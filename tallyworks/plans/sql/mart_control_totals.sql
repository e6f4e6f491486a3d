-- uses: purchase_history, groups_view
SELECT
    group_id,
    count(*) AS history_rows,
    sum(group_sum_paid)::DECIMAL(28, 4) AS paid_total,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT transaction_id) AS purchases,
    min(transaction_date) AS first_date,
    max(transaction_date) AS last_date,
    (SELECT sum(group_margin) FROM groups_view g WHERE g.group_id = h.group_id) AS margin_total
FROM purchase_history h
GROUP BY group_id
