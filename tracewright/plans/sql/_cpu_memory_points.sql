WITH tasks AS (${task_usage_profile})
SELECT job_id, task_index, 'mean_cpu:assigned_mem' AS pair, avg_mean_cpu AS x, avg_assigned_mem AS y FROM tasks
UNION ALL SELECT job_id, task_index, 'max_cpu:max_mem', avg_max_cpu, avg_max_mem FROM tasks
