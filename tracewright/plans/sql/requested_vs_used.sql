FROM (
    SELECT job_id, task_index, avg(cpu_request) AS avg_cpu_request, avg(mem_request) AS avg_mem_request
    FROM task_events
    WHERE cpu_request IS NOT NULL AND mem_request IS NOT NULL
    GROUP BY job_id, task_index
)
JOIN (${task_usage_profile}) USING (job_id, task_index)
