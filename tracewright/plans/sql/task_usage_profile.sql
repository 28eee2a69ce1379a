SELECT job_id, task_index, avg(mean_cpu) AS avg_mean_cpu, avg(assigned_mem) AS avg_assigned_mem,
       avg(max_cpu) AS avg_max_cpu, avg(max_mem) AS avg_max_mem
FROM task_usage
GROUP BY job_id, task_index
