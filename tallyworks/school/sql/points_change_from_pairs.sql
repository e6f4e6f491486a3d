-- uses: pair_point_balance
WITH sides AS (
    SELECT peer1 AS nickname, points_amount FROM pair_point_balance
    UNION ALL
    SELECT peer2, -points_amount FROM pair_point_balance
)
SELECT
    nickname AS peer,
    coalesce(sum(points_amount), 0)::BIGINT AS points_change,
    count(points_amount) AS partners
FROM peers
LEFT JOIN sides USING (nickname)
GROUP BY nickname
