-- uses: check_outcomes
SELECT
    count(*) AS total_checks,
    (round(avg(if(outcome = 'Success', 10000, 0))) / 100)::DECIMAL(5, 2) AS successful_checks,
    (round(avg(if(outcome = 'Failure', 10000, 0))) / 100)::DECIMAL(5, 2) AS unsuccessful_checks
FROM check_outcomes
