-- uses: check_outcomes
SELECT
    parent.peer,
    title AS task,
    min(parent.check_date) AS unlocked_on,
    count(DISTINCT own.check_id) AS attempts
FROM check_outcomes parent
JOIN study_tasks ON parent_task = parent.task
LEFT JOIN check_outcomes own ON own.peer = parent.peer AND own.task = title
WHERE parent.outcome = 'Success'
GROUP BY parent.peer, title
HAVING count(*) FILTER (own.outcome = 'Success') = 0
