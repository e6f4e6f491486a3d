WITH block AS (SELECT title AS task FROM study_tasks WHERE regexp_matches(title, 'DO'))
SELECT peer, max(check_date) AS completed_on
FROM task_checks
JOIN block USING (task)
JOIN check_log USING (check_id)
JOIN peers ON nickname = peer
WHERE stage = 'xp' AND xp_amount IS NOT NULL
GROUP BY peer
HAVING count(DISTINCT task) = (SELECT count(*) FROM block)
