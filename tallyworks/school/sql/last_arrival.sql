SELECT track_date, peer, min(time_of_day) AS arrival_time
FROM time_tracking
WHERE state = 1 AND time_of_day IS NOT NULL
GROUP BY track_date, peer
QUALIFY row_number() OVER (PARTITION BY track_date ORDER BY arrival_time DESC, peer) = 1
