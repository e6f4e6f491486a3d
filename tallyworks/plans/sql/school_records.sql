-- The records of all ten sources, as text.
WITH log AS (
    SELECT *, (TIME '00:00' + to_seconds(time_of_day))::VARCHAR AS clock FROM check_log
), records(source, record_key, fields) AS (
    SELECT 'peers', nickname, [nickname, birthday::VARCHAR] FROM peers
    UNION ALL SELECT 'tasks', title, [title, parent_task, max_xp::VARCHAR] FROM study_tasks
    UNION ALL SELECT 'checks', check_id::VARCHAR, [peer, task, check_date::VARCHAR] FROM task_checks
    UNION ALL SELECT stage, log_id::VARCHAR, CASE stage
        WHEN 'p2p' THEN [check_id::VARCHAR, checking_peer, status, clock]
        WHEN 'auto' THEN [check_id::VARCHAR, status, clock]
        WHEN 'xp' THEN [check_id::VARCHAR, xp_amount::VARCHAR]
    END FROM log
    UNION ALL SELECT kind, link_id::VARCHAR, CASE
        WHEN kind IN ('friend', 'recommend') THEN [peer1, peer2]
        WHEN kind = 'points' THEN [peer1, peer2, points_amount::VARCHAR]
    END FROM peer_links
    UNION ALL SELECT 'tracking', track_id::VARCHAR, [
        peer, track_date::VARCHAR, (TIME '00:00' + to_seconds(time_of_day))::VARCHAR, state::VARCHAR
    ] FROM time_tracking
)
SELECT source, record_key, fields[1] AS field1, fields[2] AS field2, fields[3] AS field3, fields[4] AS field4
FROM records
WHERE fields IS NOT NULL
