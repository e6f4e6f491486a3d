-- uses: check_outcomes
WITH days AS (
    SELECT check_date, string_agg(outcome[1], '' ORDER BY start_time NULLS LAST, check_id) AS initials
    FROM check_outcomes
    WHERE outcome <> 'Pending'
    GROUP BY check_date
)
SELECT check_date, length(list_max(string_split(initials, 'F'))) AS longest_run
FROM days
WHERE longest_run >= 3
