-- uses: purchases, average_check_rewards
WITH latest AS (
    SELECT * FROM purchases
    QUALIFY row_number() OVER (
        PARTITION BY customer_card_id ORDER BY bought_at DESC, transaction_id DESC
    ) <= 3
), means AS (
    SELECT
        customer_id,
        ((sum(total) * 10000)::HUGEINT + 50 * count(total)) // (100 * count(total)) AS hundredths
    FROM latest
    GROUP BY customer_id
)
SELECT
    customer_id,
    (hundredths::BIGINT * 0.01 * 1.2)::DECIMAL(20, 4) AS required_check_measure,
    r.* EXCLUDE (customer_id)
FROM means
JOIN average_check_rewards r USING (customer_id)
