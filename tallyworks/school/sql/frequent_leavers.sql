SELECT peer, count(*) FILTER (state = 2 AND DATE '2022-09-30' - track_date BETWEEN 0 AND 550) AS exits
FROM time_tracking
GROUP BY peer
HAVING exits > 1
