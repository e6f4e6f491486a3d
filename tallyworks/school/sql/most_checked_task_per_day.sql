SELECT check_date, task, count(*) AS attempts
FROM task_checks
GROUP BY check_date, task
QUALIFY attempts = max(attempts) OVER (PARTITION BY check_date)
