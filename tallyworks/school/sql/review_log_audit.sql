-- uses: check_outcomes
WITH stages AS (
    SELECT
        check_id,
        stage,
        count(*) AS entries,
        count(*) FILTER (status = 'Start') AS starts,
        count(*) FILTER (status = 'Success') AS passes,
        count(*) FILTER (status = 'Failure') AS fails,
        bool_or(checking_peer = peer) AS by_self
    FROM check_log
    JOIN task_checks USING (check_id)
    GROUP BY ALL
), reviews AS (
    SELECT * FROM stages WHERE stage IN ('p2p', 'auto')
)
SELECT check_id, 'no_start' AS problem FROM task_checks
    WHERE check_id NOT IN (SELECT check_id FROM stages WHERE stage = 'p2p' AND starts > 0)
UNION SELECT check_id, 'repeated_start' FROM stages WHERE stage = 'p2p' AND starts > 1
UNION SELECT check_id, 'unfinished' FROM reviews WHERE starts > 0 AND passes + fails = 0
UNION SELECT check_id, 'repeated_verdict' FROM reviews WHERE passes + fails > 1
UNION SELECT check_id, 'conflicting_verdicts' FROM reviews WHERE passes > 0 AND fails > 0
UNION SELECT check_id, 'test_without_pass' FROM stages
    WHERE stage = 'auto' AND check_id NOT IN (SELECT check_id FROM stages WHERE stage = 'p2p' AND passes > 0)
UNION SELECT check_id, 'self_review' FROM stages WHERE stage = 'p2p' AND by_self
UNION SELECT check_id, 'missing_award' FROM check_outcomes
    WHERE outcome = 'Success' AND check_id NOT IN (SELECT check_id FROM stages WHERE stage = 'xp')
UNION SELECT check_id, 'repeated_award' FROM stages WHERE stage = 'xp' AND entries > 1
