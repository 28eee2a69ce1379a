WITH tasks AS (${requested_vs_used})
SELECT job_id, task_index, 'cpu_request:mean_cpu' AS pair, avg_cpu_request AS x, avg_mean_cpu AS y FROM tasks
UNION ALL SELECT job_id, task_index, 'cpu_request:max_cpu', avg_cpu_request, avg_max_cpu FROM tasks
UNION ALL SELECT job_id, task_index, 'mem_request:assigned_mem', avg_mem_request, avg_assigned_mem FROM tasks
UNION ALL SELECT job_id, task_index, 'mem_request:max_mem', avg_mem_request, avg_max_mem FROM tasks
