-- uses: check_outcomes
SELECT peer
FROM check_outcomes
WHERE outcome = 'Success'
GROUP BY peer
HAVING list_has_all(list(task), ['C3_harbor_queue', 'DO1_tide_relay'])
   AND NOT list_contains(list(task), 'C4_maple_watch')
