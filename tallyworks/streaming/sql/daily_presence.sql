-- uses: swipe_pairs
SELECT
    track_date,
    peer,
    count(*) FILTER (is_visit) AS visits,
    coalesce(sum(seconds) FILTER (is_visit), 0)::BIGINT AS campus_seconds,
    min(time_of_day) FILTER (state = 1) AS first_entry,
    bool_or(state = 1 AND next_state IS NULL) AS still_inside
FROM swipe_pairs
GROUP BY ALL
