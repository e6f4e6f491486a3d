SELECT peer, sum(best)::BIGINT AS xp, count(*) AS tasks_rewarded
FROM (
    SELECT peer, task, max(xp_amount) AS best
    FROM task_checks
    JOIN check_log USING (check_id)
    WHERE stage = 'xp' AND xp_amount IS NOT NULL
    GROUP BY ALL
)
GROUP BY peer
