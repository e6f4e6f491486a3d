-- uses: screened_calls, record_p2p_reviews, record_auto_reviews
WITH added AS (
    SELECT *
    FROM screened_calls
    JOIN (SELECT * FROM record_p2p_reviews UNION ALL SELECT * FROM record_auto_reviews) USING (call_id)
    WHERE check_id IS NOT NULL
), checks AS (
    SELECT *, false AS is_new, NULL AS pair_points FROM task_checks
    UNION ALL
    SELECT
        check_id,
        checked_peer,
        task,
        called_at::DATE,
        true,
        count(*) OVER (PARTITION BY checking_peer, checked_peer) + (
            SELECT coalesce(sum(points_amount), 0)::BIGINT FROM peer_links
            WHERE kind = 'points' AND peer1 = checking_peer AND peer2 = checked_peer
        )
    FROM added
    WHERE result = 'opened'
), log AS (
    SELECT check_id, stage, status, false AS is_added FROM check_log
    UNION ALL
    SELECT check_id, stage, status, true FROM added
)
SELECT
    check_id,
    peer,
    task,
    check_date,
    is_new,
    count(*) FILTER (is_added AND stage = 'p2p') AS p2p_rows_added,
    count(*) FILTER (is_added AND stage = 'auto') AS auto_rows_added,
    CASE
        WHEN bool_or(stage = 'auto' AND status = 'Failure') THEN 'Failure'
        WHEN bool_or(stage = 'p2p' AND status = 'Success') THEN 'Success'
        WHEN bool_or(stage = 'p2p' AND status = 'Failure') THEN 'Failure'
        ELSE 'Pending'
    END AS outcome,
    if(outcome = 'Success' AND NOT bool_or(stage = 'xp'), max_xp, NULL) AS xp_awarded,
    pair_points
FROM checks
JOIN log USING (check_id)
LEFT JOIN study_tasks ON title = task
GROUP BY check_id, peer, task, check_date, is_new, max_xp, pair_points
HAVING bool_or(is_added)
