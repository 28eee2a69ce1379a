SELECT count(*) AS n_tasks, count(*) FILTER (interrupted) AS n_interrupted,
       100 * n_interrupted / nullif(n_tasks, 0) AS pct_interrupted,
       count(*) FILTER (finished AND NOT interrupted) AS n_finished_clean
FROM (
    SELECT bool_or(event_type IN (2, 3, 5, 6)) AS interrupted, bool_or(event_type = 4) AS finished
    FROM task_events
    GROUP BY job_id, task_index
)
