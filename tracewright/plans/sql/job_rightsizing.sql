WITH suggested AS (
    SELECT job_id,
           list(mean_cpu ORDER BY mean_cpu NULLS LAST)[(95 * count(mean_cpu) + 99) // 100] AS suggested_cpu,
           list(max_mem ORDER BY max_mem NULLS LAST)[(99 * count(max_mem) + 99) // 100] AS suggested_mem
    FROM task_usage
    GROUP BY job_id
)
SELECT job_id, cpu_request, mem_request, suggested_cpu, suggested_mem,
       suggested_cpu / nullif(cpu_request, 0) AS cpu_ratio, suggested_mem / nullif(mem_request, 0) AS mem_ratio
FROM suggested
LEFT JOIN (
    SELECT job_id, max(cpu_request) AS cpu_request, max(mem_request) AS mem_request FROM task_events GROUP BY job_id
) USING (job_id)
