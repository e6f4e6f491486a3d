-- The length of each peer review that has a timed start and a timed verdict.
-- uses: check_outcomes
SELECT
    check_id,
    task,
    check_date,
    start_time,
    min(((time_of_day::BIGINT - start_time) % 86400 + 86400) % 86400)::INT AS duration_seconds
FROM check_outcomes
JOIN check_log USING (check_id)
WHERE stage = 'p2p' AND status IN ('Success', 'Failure')
GROUP BY ALL
HAVING duration_seconds IS NOT NULL
