-- uses: purchases
SELECT
    customer_id,
    store_id,
    count(*) AS visits,
    count(*) / sum(count(*)) OVER (PARTITION BY customer_id) AS visit_share,
    max(bought_at) AS last_visit
FROM purchases
WHERE day <= DATE '2022-09-20' AND store_id IS NOT NULL
GROUP BY customer_id, store_id
