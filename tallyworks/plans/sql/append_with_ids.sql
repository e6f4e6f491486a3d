-- uses: derive_transferred_points
WITH ledger AS (
    SELECT link_id, peer1 AS checking_peer, peer2 AS checked_peer, points_amount
    FROM peer_links
    WHERE kind = 'points'
)
SELECT *, false AS is_new FROM ledger
UNION ALL
SELECT
    (SELECT coalesce(max(link_id), 0) FROM peer_links)
        + row_number() OVER (ORDER BY checking_peer, checked_peer),
    checking_peer,
    checked_peer,
    0,
    true
FROM derive_transferred_points
ANTI JOIN ledger USING (checking_peer, checked_peer)
