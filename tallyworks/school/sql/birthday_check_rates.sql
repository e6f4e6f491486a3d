WITH verdicts AS (
    SELECT
        count(DISTINCT stage) FILTER (status = 'Success') = 2 AS passed,
        bool_or(status = 'Failure') AS failed
    FROM task_checks c
    JOIN peers p ON p.nickname = c.peer AND strftime(birthday, '%m%d') = strftime(check_date, '%m%d')
    LEFT JOIN check_log l ON l.check_id = c.check_id AND l.stage IN ('p2p', 'auto')
    GROUP BY c.check_id
)
SELECT
    (round(avg(if(passed, 10000, 0))) / 100)::DECIMAL(5, 2) AS successful_checks,
    (round(avg(if(failed, 10000, 0))) / 100)::DECIMAL(5, 2) AS unsuccessful_checks
FROM verdicts
