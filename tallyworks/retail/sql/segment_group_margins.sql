-- uses: purchase_history, customer_segments
SELECT *, row_number() OVER (PARTITION BY segment ORDER BY margin_total DESC, group_id)::INT AS margin_place
FROM (
    SELECT
        segment,
        group_id,
        count(DISTINCT customer_id) AS customers,
        count(*) AS purchases,
        coalesce(sum(group_sum_paid), 0)::DECIMAL(28, 4) AS paid_total,
        coalesce(sum(group_sum_paid - group_cost), 0) AS margin_total
    FROM purchase_history
    JOIN customer_segments USING (customer_id)
    WHERE transaction_date <= DATE '2022-09-20'
    GROUP BY ALL
)
