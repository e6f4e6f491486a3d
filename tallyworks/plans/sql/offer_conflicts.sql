-- uses: combined_offers, group_names
WITH grouped AS (
    SELECT o.*, coalesce(p.group_id, reward_id) AS group_id
    FROM combined_offers o
    LEFT JOIN product_grid p ON offer = 'offer_cross_sell' AND sku_id = reward_id
), judged AS (
    SELECT *, first(offer) OVER (PARTITION BY customer_id, group_id ORDER BY offer_discount_depth DESC, offer) AS chosen
    FROM grouped
)
SELECT
    customer_id,
    group_id,
    group_name,
    count(DISTINCT offer) AS lists,
    min(offer_discount_depth) AS lowest_depth,
    max(offer_discount_depth) AS chosen_depth,
    chosen AS chosen_offer,
    count(*) FILTER (offer = chosen) AS kept_rows,
    count(*) FILTER (offer <> chosen) AS withdrawn_rows
FROM judged
LEFT JOIN group_names USING (group_id)
GROUP BY ALL
HAVING lowest_depth < chosen_depth
