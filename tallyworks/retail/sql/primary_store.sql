-- uses: purchases, store_share, customer_metrics
WITH recent AS (
    SELECT
        customer_id,
        list_distinct(list(store_id ORDER BY bought_at DESC, transaction_id DESC)[:3]) AS stores
    FROM purchases
    WHERE day <= DATE '2022-09-20' AND store_id IS NOT NULL
    GROUP BY customer_id
), most_visited AS (
    SELECT customer_id, first(store_id ORDER BY visits DESC, last_visit DESC, store_id) AS store_id
    FROM store_share
    GROUP BY customer_id
)
SELECT
    customer_id,
    if(len(stores) = 1, stores[1], store_id) AS primary_store,
    CASE WHEN len(stores) = 1 THEN 'recent' WHEN len(stores) > 1 THEN 'share' END AS basis
FROM customer_metrics
LEFT JOIN recent USING (customer_id)
LEFT JOIN most_visited USING (customer_id)
