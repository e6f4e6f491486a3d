-- uses: check_outcomes
SELECT check_id, max_xp AS xp_amount
FROM check_outcomes
JOIN study_tasks ON title = task
WHERE outcome = 'Success'
