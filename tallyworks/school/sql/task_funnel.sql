-- uses: check_outcomes, timed_reviews
WITH tries AS (
    SELECT *, row_number() OVER in_order AS attempt
    FROM check_outcomes
    WINDOW in_order AS (PARTITION BY task, peer ORDER BY check_date, start_time NULLS LAST, check_id)
)
SELECT
    title AS task,
    count(t.check_id) AS attempts,
    count(DISTINCT peer) AS peers_tried,
    count(DISTINCT peer) FILTER (outcome = 'Success') AS peers_passed,
    count(*) FILTER (outcome = 'Success' AND attempt = 1) AS passed_first_try,
    median(duration_seconds) AS median_review_seconds
FROM study_tasks
LEFT JOIN tries t ON t.task = title
LEFT JOIN timed_reviews r ON r.check_id = t.check_id
GROUP BY title
