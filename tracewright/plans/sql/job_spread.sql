SELECT job_id, count(DISTINCT task_index) AS n_tasks, count(DISTINCT [machine_id]) AS n_machines,
       count(DISTINCT machine_id) AS n_placed_machines
FROM task_events
GROUP BY job_id
ORDER BY job_id
