-- uses: counted_lines
SELECT
    customer_id,
    transaction_id,
    day AS transaction_date,
    group_id,
    sum(purchase_price * quantity) AS group_cost,
    sum(list_value)::DECIMAL(28, 4) AS group_summ,
    sum(paid)::DECIMAL(28, 4) AS group_sum_paid
FROM counted_lines
GROUP BY ALL
