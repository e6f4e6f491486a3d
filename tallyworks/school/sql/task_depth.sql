-- uses: task_ancestors
SELECT task, len(ancestors)::INT AS prev_count FROM task_ancestors
