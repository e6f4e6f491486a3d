-- Covers the rules that well-formed input tables can break.
SELECT stage AS source, log_id::VARCHAR AS record_key, 'check_id' AS column_name, NULL::VARCHAR AS bad_value
    FROM check_log WHERE stage = 'p2p' AND check_id IS NULL
UNION ALL SELECT stage, log_id::VARCHAR, 'checking_peer', NULL
    FROM check_log WHERE stage = 'p2p' AND checking_peer IS NULL
UNION ALL SELECT stage, log_id::VARCHAR, 'status', status
    FROM check_log WHERE stage IN ('p2p', 'auto') AND status NOT IN ('Start', 'Success', 'Failure')
UNION ALL SELECT stage, log_id::VARCHAR, 'xp_amount', xp_amount::VARCHAR
    FROM check_log WHERE stage = 'xp' AND xp_amount < 0
UNION ALL SELECT 'tracking', track_id::VARCHAR, 'state', state::VARCHAR
    FROM time_tracking WHERE state NOT IN (1, 2)
