WITH opening AS (
    SELECT peer1 AS checking_peer, peer2 AS checked_peer, sum(coalesce(points_amount, 0))::BIGINT AS balance
    FROM peer_links
    WHERE kind = 'points'
    GROUP BY ALL
), started AS (
    SELECT checking_peer, peer AS checked_peer, count(*) AS starts
    FROM check_log
    JOIN task_checks USING (check_id)
    WHERE stage = 'p2p' AND status = 'Start' AND checking_peer IS NOT NULL
    GROUP BY ALL
)
SELECT
    checking_peer,
    checked_peer,
    coalesce(balance, 0) AS opening_points,
    coalesce(starts, 0) AS added_points,
    opening_points + added_points AS points_amount,
    CASE WHEN balance IS NULL THEN 'inserted' WHEN starts IS NULL THEN 'unchanged' ELSE 'updated' END
        AS change_kind
FROM opening
FULL JOIN started USING (checking_peer, checked_peer)
