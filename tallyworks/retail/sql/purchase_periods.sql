-- uses: purchase_history, group_discounts
SELECT
    customer_id,
    group_id,
    min(transaction_date) AS first_group_purchase_date,
    max(transaction_date) AS last_group_purchase_date,
    count(*) AS group_purchase,
    (max(transaction_date) - min(transaction_date) + 1) / count(*) AS group_frequency,
    coalesce(min(min_discount), 0) AS group_min_discount
FROM purchase_history
LEFT JOIN group_discounts USING (customer_id, group_id)
GROUP BY customer_id, group_id
