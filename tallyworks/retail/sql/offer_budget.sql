-- uses: combined_offers, counted_lines, group_names
WITH valued AS (
    SELECT
        o.*,
        if(offer = 'offer_cross_sell', (SELECT group_id FROM product_grid WHERE sku_id = reward_id), reward_id) AS group_id,
        coalesce((
            SELECT sum(list_value)::DOUBLE / count(DISTINCT transaction_id)
            FROM counted_lines l
            WHERE l.customer_id = o.customer_id AND list_value IS NOT NULL
              AND reward_id = if(offer = 'offer_cross_sell', l.sku_id, l.group_id)
        ), 0) AS usual_value
    FROM combined_offers o
)
SELECT
    offer,
    group_id,
    group_name,
    count(*) AS offers,
    count(DISTINCT customer_id) AS customers,
    sum(usual_value) AS list_value,
    sum(usual_value * offer_discount_depth / 100) AS discount_cost
FROM valued
LEFT JOIN group_names USING (group_id)
GROUP BY ALL
