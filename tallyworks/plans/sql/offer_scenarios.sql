-- uses: combined_offers, trial_offers, recent_groups
WITH compared AS (
    SELECT
        offer,
        customer_id,
        reward_id,
        coalesce(base.offer_discount_depth, trial.offer_discount_depth) AS offer_discount_depth,
        base.target_value AS base_target,
        trial.target_value AS trial_target,
        CASE
            WHEN base.offer IS NULL THEN 'added'
            WHEN trial.offer IS NULL THEN 'dropped'
            WHEN base_target IS DISTINCT FROM trial_target THEN 'retargeted'
            ELSE 'unchanged'
        END AS change_kind
    FROM combined_offers base
    FULL JOIN trial_offers trial USING (offer, customer_id, reward_id)
)
SELECT c.*, g.group_margin AS recent_margin
FROM compared c
LEFT JOIN product_grid p ON offer = 'offer_cross_sell' AND sku_id = reward_id
JOIN recent_groups g ON g.customer_id = c.customer_id AND g.group_id = coalesce(p.group_id, reward_id)
