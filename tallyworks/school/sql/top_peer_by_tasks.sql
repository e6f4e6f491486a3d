-- uses: check_outcomes
SELECT peer, count(DISTINCT task) AS tasks_completed
FROM check_outcomes
WHERE outcome = 'Success'
GROUP BY peer
ORDER BY tasks_completed DESC, peer
LIMIT 1
