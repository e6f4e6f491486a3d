-- uses: validate_xp
-- Before any deadline has passed, just those decisions are final that no further row could change.
SELECT
    *,
    (
        check_id IS NULL
        OR reason IN ('negative', 'above_maximum')
        OR reason = 'not_successful'
            AND check_id IN (SELECT check_id FROM check_log WHERE stage = 'auto' AND status = 'Failure')
    ) IS TRUE AS is_final
FROM validate_xp
