-- uses: screened_calls
WITH numbered AS (
    SELECT
        *,
        (SELECT coalesce(max(check_id), 0) FROM task_checks)
            + count(*) FILTER (status = 'Start') OVER (ORDER BY called_at, call_id) AS new_id
    FROM screened_calls
    WHERE stage = 'p2p' AND is_valid
), stored AS (
    SELECT peer AS checked_peer, checking_peer, task, arg_max({status: status, id: check_id}, log_id) AS step
    FROM check_log
    JOIN task_checks USING (check_id)
    WHERE stage = 'p2p'
    GROUP BY ALL
), paired AS (
    SELECT *, coalesce(lag({status: status, id: new_id}) OVER review, step) AS previous
    FROM numbered
    LEFT JOIN stored USING (checked_peer, checking_peer, task)
    WINDOW review AS (PARTITION BY checked_peer, checking_peer, task ORDER BY called_at, call_id)
)
SELECT
    call_id,
    CASE WHEN status = 'Start' THEN 'opened' WHEN previous.status = 'Start' THEN 'closed' ELSE 'unmatched' END
        AS result,
    CASE result WHEN 'opened' THEN new_id WHEN 'closed' THEN previous.id END AS check_id
FROM paired
UNION ALL
SELECT call_id, 'invalid', NULL FROM screened_calls WHERE stage = 'p2p' AND NOT is_valid
