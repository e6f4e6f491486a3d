-- uses: purchase_history
SELECT
    customer_id,
    group_id,
    count(*)::INT AS receipts_used,
    coalesce(sum(group_sum_paid - group_cost), 0) AS group_margin
FROM (
    SELECT * FROM purchase_history
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, group_id ORDER BY transaction_date DESC, transaction_id DESC
    ) <= 5
)
GROUP BY ALL
