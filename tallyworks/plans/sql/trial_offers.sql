-- The offers of the trial campaign.
-- like: combined_offers
-- but: group_churn_rate < 25 AND group_discount_share < 16 => group_churn_rate < 3 AND group_discount_share < 0.7
-- but: group_churn_rate <= 0.5 AND group_discount_share < 0.35 => group_churn_rate <= 3 AND group_discount_share < 0.7
-- but: DATE '2018-01-08' => DATE '2021-01-01'
-- but: ) <= 3 => ) <= 10
-- but: ) <= 100 => ) <= 1000
-- but: group_stability_index < 1 => group_stability_index < 0.5
