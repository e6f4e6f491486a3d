-- uses: apply_point_transfers, validate_xp
WITH awards AS (
    SELECT peer, task, accepted, xp_amount FROM validate_xp JOIN task_checks USING (check_id)
), best AS (
    SELECT peer, max(xp_amount) AS amount FROM awards WHERE accepted GROUP BY peer, task
)
SELECT
    nickname AS peer,
    (SELECT coalesce(sum(points_amount), 0)::BIGINT FROM apply_point_transfers WHERE checking_peer = nickname)
        AS points_earned,
    (SELECT coalesce(sum(points_amount), 0)::BIGINT FROM apply_point_transfers WHERE checked_peer = nickname)
        AS points_paid,
    (SELECT count(*) FROM awards WHERE awards.peer = nickname AND accepted) AS accepted_awards,
    (SELECT count(*) FROM awards WHERE awards.peer = nickname AND NOT accepted) AS rejected_awards,
    (SELECT coalesce(sum(amount), 0)::BIGINT FROM best WHERE best.peer = nickname) AS xp
FROM peers
