-- uses: timed_reviews
SELECT check_id, duration_seconds
FROM timed_reviews
ORDER BY check_date DESC, start_time DESC, check_id DESC
LIMIT 1
