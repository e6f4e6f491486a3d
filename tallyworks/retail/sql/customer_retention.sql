-- uses: purchases
WITH aged AS (
    SELECT *, date_trunc('month', min(day) OVER (PARTITION BY customer_id))::DATE AS cohort
    FROM purchases
    WHERE day <= DATE '2022-09-20'
)
SELECT
    cohort,
    date_diff('month', cohort, day)::INT AS months_since,
    count(DISTINCT customer_id) AS customers,
    customers / (SELECT count(DISTINCT customer_id) FROM aged WHERE cohort = a.cohort) AS retained_share
FROM aged a
GROUP BY cohort, months_since
