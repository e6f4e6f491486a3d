-- uses: screened_calls, record_p2p_reviews
WITH found AS (
    SELECT
        call_id,
        is_valid,
        coalesce(
            (SELECT r.check_id
             FROM screened_calls p
             JOIN record_p2p_reviews r USING (call_id)
             WHERE r.result = 'closed' AND p.status = 'Success'
               AND p.checked_peer = a.checked_peer AND p.task = a.task AND p.called_at <= a.called_at
             ORDER BY p.called_at DESC, p.call_id DESC
             LIMIT 1),
            (SELECT c.check_id
             FROM check_log l
             JOIN task_checks c USING (check_id)
             WHERE l.stage = 'p2p' AND l.status = 'Success' AND c.peer = a.checked_peer AND c.task = a.task
             ORDER BY c.check_date DESC, l.time_of_day DESC NULLS LAST, l.log_id DESC
             LIMIT 1)
        ) AS passed_check
    FROM screened_calls a
    WHERE stage = 'auto'
)
SELECT
    call_id,
    CASE WHEN NOT is_valid THEN 'invalid' WHEN passed_check IS NULL THEN 'unmatched' ELSE 'attached' END
        AS result,
    CASE WHEN is_valid THEN passed_check END AS check_id
FROM found
