SELECT
    c.check_id,
    c.peer,
    c.task,
    c.check_date,
    min(time_of_day) FILTER (stage = 'p2p' AND status = 'Start') AS start_time,
    CASE
        WHEN bool_or(stage = 'auto' AND status = 'Failure') THEN 'Failure'
        WHEN bool_or(stage = 'p2p' AND status = 'Success') THEN 'Success'
        WHEN bool_or(stage = 'p2p' AND status = 'Failure') THEN 'Failure'
        ELSE 'Pending'
    END AS outcome
FROM task_checks c
LEFT JOIN check_log l ON l.check_id = c.check_id
GROUP BY ALL
