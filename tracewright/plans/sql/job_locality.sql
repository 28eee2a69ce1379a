SELECT count(*) AS n_jobs, count(*) FILTER (n_tasks > 1) AS n_multi_task,
       count(*) FILTER (n_tasks > 1 AND n_machines > 1) AS n_spread,
       100 * n_spread / nullif(n_jobs, 0) AS pct_of_jobs,
       100 * n_spread / nullif(n_multi_task, 0) AS pct_of_multi_task,
       count(*) FILTER (n_tasks > 1 AND n_placed_machines > 1) AS n_spread_placed,
       100 * n_spread_placed / nullif(n_jobs, 0) AS pct_of_jobs_placed,
       100 * n_spread_placed / nullif(n_multi_task, 0) AS pct_of_multi_task_placed
FROM (${job_spread})
