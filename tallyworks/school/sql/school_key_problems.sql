-- uses: school_records
WITH links AS (
    SELECT * FROM peer_links WHERE kind IN ('friend', 'recommend', 'points')
), orphans(source, column_name, key_value) AS (
    SELECT 'checks', 'peer', peer FROM task_checks ANTI JOIN peers ON nickname = peer
    UNION ALL SELECT 'tracking', 'peer', peer FROM time_tracking ANTI JOIN peers ON nickname = peer
    UNION ALL SELECT stage, 'checking_peer', checking_peer
        FROM check_log ANTI JOIN peers ON nickname = checking_peer WHERE stage = 'p2p'
    UNION ALL SELECT kind, 'peer1', peer1 FROM links ANTI JOIN peers ON nickname = peer1
    UNION ALL SELECT kind, 'peer2', peer2 FROM links ANTI JOIN peers ON nickname = peer2
    UNION ALL SELECT 'checks', 'task', task FROM task_checks ANTI JOIN study_tasks ON title = task
    UNION ALL SELECT 'tasks', 'parent_task', parent_task
        FROM study_tasks WHERE parent_task NOT IN (SELECT title FROM study_tasks)
    UNION ALL SELECT stage, 'check_id', check_id::VARCHAR
        FROM check_log ANTI JOIN task_checks USING (check_id) WHERE stage IN ('p2p', 'auto', 'xp')
), key_columns(source, column_name) AS (
    VALUES ('peers', 'nickname'), ('tasks', 'title'), ('checks', 'check_id'), ('tracking', 'track_id'),
        ('p2p', 'log_id'), ('auto', 'log_id'), ('xp', 'log_id'),
        ('friend', 'link_id'), ('recommend', 'link_id'), ('points', 'link_id')
)
SELECT source, column_name, 'orphan' AS problem, key_value, count(*) AS row_count
FROM orphans
WHERE key_value IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT source, column_name, 'repeated_key', record_key, count(*)
FROM school_records
JOIN key_columns USING (source)
GROUP BY ALL
HAVING count(*) > 1
