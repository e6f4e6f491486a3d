SELECT peer, count(*) FILTER (state = 1 AND time_of_day < 75600) AS entries
FROM time_tracking
GROUP BY peer
HAVING entries >= 2
