SELECT checking_peer, peer AS checked_peer, count(DISTINCT check_id) AS points_amount
FROM check_log
JOIN task_checks USING (check_id)
WHERE stage = 'p2p' AND checking_peer IS NOT NULL
GROUP BY ALL
