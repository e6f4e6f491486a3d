-- uses: groups_view, group_discounts, group_names, purchase_history, customer_snapshots
WITH margins AS (
    SELECT
        customer_id,
        group_id,
        sum(group_sum_paid - group_cost) AS earned,
        count(group_sum_paid - group_cost) AS known
    FROM purchase_history
    GROUP BY ALL
)
SELECT
    customer_id,
    TIMESTAMP '2021-02-15' AS start_date,
    TIMESTAMP '2022-06-01' AS end_date,
    round(471 * purchases / nullif(active_days, 0))::BIGINT + 1 AS required_transactions_count,
    group_id,
    group_name,
    depth_rounded_up AS offer_discount_depth
FROM groups_view
JOIN group_discounts USING (customer_id, group_id)
JOIN margins USING (customer_id, group_id)
JOIN group_names USING (group_id)
JOIN customer_snapshots USING (customer_id)
WHERE analysis_year = 2022
  AND group_churn_rate <= 0.5 AND group_discount_share < 0.35
  AND depth_rounded_up * known < 0.3 * earned
QUALIFY group_affinity_index = max(group_affinity_index) OVER (PARTITION BY customer_id)
