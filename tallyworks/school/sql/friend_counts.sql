-- Every peer's number of different friends.
WITH friendships AS (
    SELECT peer1 AS nickname, peer2 AS friend FROM peer_links WHERE kind = 'friend' AND peer1 <> peer2
    UNION
    SELECT peer2, peer1 FROM peer_links WHERE kind = 'friend' AND peer1 <> peer2
)
SELECT nickname AS peer, count(friend) AS friends_count
FROM peers
LEFT JOIN friendships USING (nickname)
GROUP BY nickname
