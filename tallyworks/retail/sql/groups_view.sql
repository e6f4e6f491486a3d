-- uses: purchase_history, purchase_periods, group_discounts
WITH pairs AS (
    SELECT
        customer_id,
        group_id,
        first_group_purchase_date AS first_day,
        last_group_purchase_date AS last_day,
        last_day - first_day + 1 AS span,
        group_purchase AS n
    FROM purchase_periods
), visits AS (
    SELECT p.customer_id, p.group_id, count(DISTINCT h.transaction_id) AS visits
    FROM pairs p
    JOIN purchase_history h
      ON h.customer_id = p.customer_id AND h.transaction_date BETWEEN p.first_day AND p.last_day
    GROUP BY ALL
), gaps AS (
    SELECT *, transaction_date - lag(transaction_date) OVER by_date AS gap
    FROM purchase_history
    WINDOW by_date AS (PARTITION BY customer_id, group_id ORDER BY transaction_date)
)
SELECT
    customer_id,
    group_id,
    n / visits AS group_affinity_index,
    (DATE '2022-09-20' - last_day) * n / span AS group_churn_rate,
    coalesce(sum(abs(gap * n - span)) / (span * (n - 1)), 0) AS group_stability_index,
    coalesce(
        sum(group_sum_paid - group_cost)
            FILTER (DATE '2022-09-20' - transaction_date BETWEEN 0 AND 1000),
        0
    ) AS group_margin,
    coalesce(min(discounted_receipts), 0) / n AS group_discount_share,
    coalesce(min(min_discount), 0) AS group_minimum_discount,
    avg(group_sum_paid::DOUBLE / nullif(group_summ, 0)::DOUBLE) AS group_average_discount
FROM gaps
JOIN pairs USING (customer_id, group_id)
JOIN visits USING (customer_id, group_id)
LEFT JOIN group_discounts USING (customer_id, group_id)
GROUP BY customer_id, group_id, n, span, last_day, visits
