-- Each timed entry or exit with the peer's next one of the same day.
SELECT
    *,
    lead(state) OVER day AS next_state,
    lead(time_of_day) OVER day AS next_time,
    next_time::BIGINT - time_of_day AS seconds,
    coalesce(state = 1 AND next_state = 2, false) AS is_visit
FROM time_tracking
WHERE state IN (1, 2) AND time_of_day IS NOT NULL
WINDOW day AS (PARTITION BY peer, track_date ORDER BY time_of_day, track_id)
