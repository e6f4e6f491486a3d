WITH winners AS (
    SELECT f.peer2 AS nickname, r.peer2 AS recommended_peer, count(*) AS votes
    FROM peer_links f
    JOIN peer_links r USING (peer1)
    WHERE f.kind = 'friend' AND r.kind = 'recommend' AND r.peer2 <> f.peer2
    GROUP BY f.peer2, r.peer2
    QUALIFY row_number() OVER (PARTITION BY nickname ORDER BY votes DESC, recommended_peer) = 1
)
SELECT nickname AS peer, recommended_peer, coalesce(votes, 0) AS votes
FROM peers
LEFT JOIN winners USING (nickname)
