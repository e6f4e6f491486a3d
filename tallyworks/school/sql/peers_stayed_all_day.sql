SELECT track_date, peer
FROM time_tracking
GROUP BY ALL
HAVING count(*) FILTER (state = 1) = 1 AND count(*) FILTER (state = 2) >= 1
