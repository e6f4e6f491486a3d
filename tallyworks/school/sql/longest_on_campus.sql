-- uses: swipe_pairs
SELECT track_date, peer, sum(seconds)::BIGINT AS campus_seconds
FROM swipe_pairs
WHERE is_visit
GROUP BY track_date, peer
QUALIFY row_number() OVER (PARTITION BY track_date ORDER BY campus_seconds DESC, peer) = 1
