-- uses: check_outcomes
SELECT DISTINCT check_id, peer, task, xp_amount AS xp
FROM check_outcomes
JOIN check_log USING (check_id)
WHERE outcome = 'Success' AND stage = 'xp'
