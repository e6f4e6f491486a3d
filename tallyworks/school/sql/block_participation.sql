WITH started AS (
    SELECT
        nickname IN (SELECT peer FROM task_checks WHERE regexp_matches(task, 'C')) AS one,
        nickname IN (SELECT peer FROM task_checks WHERE regexp_matches(task, 'DO')) AS two
    FROM peers
)
SELECT
    (round(avg(if(one, 10000, 0))) / 100)::DECIMAL(5, 2) AS started_block1,
    (round(avg(if(two, 10000, 0))) / 100)::DECIMAL(5, 2) AS started_block2,
    (round(avg(if(one AND two, 10000, 0))) / 100)::DECIMAL(5, 2) AS started_both_blocks,
    (round(avg(if(one OR two, 0, 10000))) / 100)::DECIMAL(5, 2) AS started_no_blocks
FROM started
