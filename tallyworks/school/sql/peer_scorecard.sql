-- uses: friend_counts, check_outcomes, total_xp, apply_point_transfers, swipe_pairs
SELECT
    f.peer,
    (SELECT count(*) FROM check_outcomes WHERE peer = f.peer) AS attempts,
    (SELECT count(DISTINCT task) FROM check_outcomes WHERE peer = f.peer AND outcome = 'Success')
        AS tasks_completed,
    coalesce(x.xp, 0) AS xp,
    rank() OVER (ORDER BY coalesce(x.xp, 0) DESC) AS xp_rank,
    ((SELECT coalesce(sum(points_amount), 0) FROM apply_point_transfers WHERE checking_peer = f.peer)
        - (SELECT coalesce(sum(points_amount), 0) FROM apply_point_transfers WHERE checked_peer = f.peer)
    )::BIGINT AS points_balance,
    f.friends_count,
    (SELECT coalesce(sum(seconds), 0)::BIGINT FROM swipe_pairs WHERE peer = f.peer AND is_visit)
        AS campus_seconds
FROM friend_counts f
LEFT JOIN total_xp x ON x.peer = f.peer
