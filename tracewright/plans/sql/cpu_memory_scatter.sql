FROM (${_cpu_memory_points})
QUALIFY dense_rank() OVER (ORDER BY md5(job_id || ':' || task_index)) <= 1000
