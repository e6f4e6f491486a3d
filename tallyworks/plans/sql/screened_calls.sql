-- Each distinct review call, and whether it is valid.
SELECT DISTINCT
    *,
    coalesce(
        called_at IS NOT NULL
        AND status IN ('Start', 'Success', 'Failure')
        AND task IN (SELECT title FROM study_tasks)
        AND checked_peer IN (SELECT nickname FROM peers)
        AND (stage = 'auto' OR checking_peer IN (SELECT nickname FROM peers)),
        false
    ) AS is_valid
FROM review_calls
