-- uses: offer_average_check_by_period, offer_average_check_by_count
-- uses: offer_visit_frequency, offer_cross_sell
SELECT 'offer_average_check_by_period' AS offer, customer_id, group_id AS reward_id, group_name AS reward_name,
       required_check_measure::DECIMAL(24, 4) AS target_value, offer_discount_depth
FROM offer_average_check_by_period
UNION ALL
SELECT 'offer_average_check_by_count', customer_id, group_id, group_name, required_check_measure, offer_discount_depth
FROM offer_average_check_by_count
UNION ALL
SELECT 'offer_visit_frequency', customer_id, group_id, group_name, required_transactions_count, offer_discount_depth
FROM offer_visit_frequency
UNION ALL
SELECT 'offer_cross_sell', customer_id, sku_id, sku_name, NULL, offer_discount_depth FROM offer_cross_sell
