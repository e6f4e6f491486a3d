-- uses: check_outcomes
SELECT log_id, check_id, xp_amount, reason IS NULL AS accepted, reason
FROM (
    SELECT
        l.*,
        CASE
            WHEN o.check_id IS NULL THEN 'unknown_check'
            WHEN xp_amount < 0 THEN 'negative'
            WHEN xp_amount > max_xp THEN 'above_maximum'
            WHEN outcome <> 'Success' THEN 'not_successful'
        END AS reason
    FROM check_log l
    LEFT JOIN check_outcomes o ON o.check_id = l.check_id
    LEFT JOIN study_tasks t ON t.title = o.task
    WHERE stage = 'xp'
)
