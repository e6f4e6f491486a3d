-- A peak can only begin at an entry, so presence is counted at each of those.
-- uses: swipe_pairs
WITH visits AS (
    SELECT * FROM swipe_pairs WHERE is_visit AND seconds > 0
), entries AS (
    SELECT e.track_date, e.track_id, e.peer, e.time_of_day, count(*) AS present
    FROM visits e
    JOIN visits v
      ON v.track_date = e.track_date AND v.time_of_day <= e.time_of_day AND e.time_of_day < v.next_time
    GROUP BY ALL
)
SELECT
    track_date,
    count(DISTINCT peer) AS visitors,
    max(present) AS peak_peers,
    first(time_of_day ORDER BY present DESC, time_of_day) AS peak_time
FROM entries
GROUP BY track_date
