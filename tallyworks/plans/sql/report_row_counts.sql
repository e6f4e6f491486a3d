-- uses: pair_point_balance, successful_check_xp, peers_stayed_all_day, points_change
-- uses: points_change_from_pairs, most_checked_task_per_day, block_completion, recommended_reviewer
-- uses: block_participation, birthday_check_rates, passed_two_not_third, task_depth
-- uses: lucky_days, top_xp_peer, early_arrivals, frequent_leavers
-- uses: early_entry_rate_by_month
SELECT 'pair_point_balance' AS report, count(*) AS row_count FROM pair_point_balance
UNION ALL SELECT 'successful_check_xp', count(*) FROM successful_check_xp
UNION ALL SELECT 'peers_stayed_all_day', count(*) FROM peers_stayed_all_day
UNION ALL SELECT 'points_change', count(*) FROM points_change
UNION ALL SELECT 'points_change_from_pairs', count(*) FROM points_change_from_pairs
UNION ALL SELECT 'most_checked_task_per_day', count(*) FROM most_checked_task_per_day
UNION ALL SELECT 'block_completion', count(*) FROM block_completion
UNION ALL SELECT 'recommended_reviewer', count(*) FROM recommended_reviewer
UNION ALL SELECT 'block_participation', count(*) FROM block_participation
UNION ALL SELECT 'birthday_check_rates', count(*) FROM birthday_check_rates
UNION ALL SELECT 'passed_two_not_third', count(*) FROM passed_two_not_third
UNION ALL SELECT 'task_depth', count(*) FROM task_depth
UNION ALL SELECT 'lucky_days', count(*) FROM lucky_days
UNION ALL SELECT 'top_xp_peer', count(*) FROM top_xp_peer
UNION ALL SELECT 'early_arrivals', count(*) FROM early_arrivals
UNION ALL SELECT 'frequent_leavers', count(*) FROM frequent_leavers
UNION ALL SELECT 'early_entry_rate_by_month', count(*) FROM early_entry_rate_by_month
