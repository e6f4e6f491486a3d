-- uses: purchases, average_check_rewards
WITH means AS (
    SELECT
        customer_id,
        ((sum(total) * 10000)::HUGEINT + 50 * count(total)) // (100 * count(total)) AS hundredths
    FROM purchases
    WHERE day BETWEEN DATE '2018-01-08' AND DATE '2022-09-09'
    GROUP BY customer_id
)
SELECT
    customer_id,
    (hundredths::BIGINT * 0.01 * 1.2)::DECIMAL(20, 4) AS required_check_measure,
    r.* EXCLUDE (customer_id)
FROM means
JOIN average_check_rewards r USING (customer_id)
