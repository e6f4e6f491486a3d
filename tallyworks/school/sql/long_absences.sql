-- uses: swipe_pairs
SELECT track_date, peer, max(seconds) AS longest_seconds
FROM swipe_pairs
WHERE state = 2 AND next_state = 1
GROUP BY ALL
HAVING longest_seconds > 3600
