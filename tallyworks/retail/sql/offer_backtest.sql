-- uses: replayed_offers, counted_lines
SELECT
    offer,
    o.customer_id,
    reward_id,
    target_value,
    offer_discount_depth,
    count(DISTINCT transaction_id) AS later_receipts,
    later_receipts - count(DISTINCT transaction_id) FILTER (discount > 0) AS full_price_receipts,
    coalesce(sum(paid - purchase_price * quantity), 0)::DECIMAL(38, 8) AS later_margin,
    coalesce(sum(list_value::DOUBLE * offer_discount_depth / 100), 0) AS discount_cost
FROM replayed_offers o
LEFT JOIN counted_lines l
    ON l.customer_id = o.customer_id
    AND reward_id = if(offer = 'offer_cross_sell', l.sku_id, l.group_id)
    AND day BETWEEN DATE '2022-03-25' AND DATE '2022-09-20'
GROUP BY offer, o.customer_id, reward_id, target_value, offer_discount_depth
