WITH ledger AS (SELECT * FROM peer_links WHERE kind = 'points')
SELECT
    nickname AS peer,
    ((SELECT coalesce(sum(points_amount), 0) FROM ledger WHERE peer1 = nickname)
        - (SELECT coalesce(sum(points_amount), 0) FROM ledger WHERE peer2 = nickname))::BIGINT
        AS points_change
FROM peers
