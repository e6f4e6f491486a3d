WITH verdicts AS (
    SELECT * FROM check_log JOIN task_checks USING (check_id) WHERE status IN ('Success', 'Failure')
)
SELECT
    r.checking_peer,
    count(DISTINCT r.check_id) AS judged,
    count(DISTINCT r.check_id) FILTER (r.status = 'Success') AS passed,
    count(DISTINCT t.check_id) AS tested,
    count(DISTINCT t.check_id) FILTER (t.status = 'Failure') AS overturned,
    (round(10000 * overturned / nullif(tested, 0)) / 100)::DECIMAL(5, 2) AS overturned_percent
FROM verdicts r
LEFT JOIN verdicts t ON t.check_id = r.check_id AND t.stage = 'auto' AND r.status = 'Success'
WHERE r.stage = 'p2p' AND r.checking_peer IS NOT NULL
GROUP BY r.checking_peer
