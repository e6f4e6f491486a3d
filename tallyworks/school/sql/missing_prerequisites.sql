-- uses: check_outcomes, task_ancestors
WITH needs AS (
    SELECT *, unnest(ancestors) AS needed, generate_subscripts(ancestors, 1) AS level
    FROM task_checks
    JOIN task_ancestors USING (task)
)
SELECT check_id, peer, task, count(*)::INT AS missing_count, arg_min(needed, level) AS first_missing
FROM needs n
WHERE NOT EXISTS (
    SELECT 1 FROM check_outcomes o
    WHERE o.peer = n.peer AND o.task = n.needed AND o.outcome = 'Success' AND o.check_date <= n.check_date
)
GROUP BY ALL
