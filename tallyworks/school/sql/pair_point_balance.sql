WITH directed AS (
    SELECT peer1, peer2, min(link_id) AS first_id, sum(coalesce(points_amount, 0))::BIGINT AS earned
    FROM peer_links
    WHERE kind = 'points' AND peer1 <> peer2
    GROUP BY ALL
)
SELECT there.peer1, there.peer2, there.earned - coalesce(back.earned, 0) AS points_amount
FROM directed there
LEFT JOIN directed back ON back.peer1 = there.peer2 AND back.peer2 = there.peer1
WHERE coalesce(there.first_id < back.first_id, true)
