-- The ancestors, root first, of each task that reaches a root.
WITH RECURSIVE paths AS (
    SELECT title AS task, []::VARCHAR[] AS ancestors FROM study_tasks WHERE parent_task IS NULL
    UNION ALL
    SELECT title, list_append(ancestors, task) FROM paths JOIN study_tasks ON parent_task = task
)
SELECT * FROM paths
