SELECT log_id, peer, checking_peer AS recommended_peer
FROM check_log
JOIN task_checks USING (check_id)
WHERE stage = 'p2p' AND status = 'Success' AND checking_peer IS NOT NULL
