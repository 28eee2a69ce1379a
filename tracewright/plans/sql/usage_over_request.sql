WITH requests AS (
    SELECT job_id, task_index, start_us,
           first(cpu_request ORDER BY ts_us DESC, cpu_request) FILTER (cpu_request IS NOT NULL) AS cpu,
           first(mem_request ORDER BY ts_us DESC, mem_request) FILTER (mem_request IS NOT NULL) AS mem
    FROM (SELECT DISTINCT job_id, task_index, start_us FROM task_usage)
    JOIN task_events USING (job_id, task_index)
    WHERE ts_us <= start_us
    GROUP BY job_id, task_index, start_us
)
SELECT job_id, count(*) AS n_rows, count(*) FILTER (cpu IS NULL OR mem IS NULL) AS n_unmatched,
       count(*) FILTER (mean_cpu > cpu) AS n_cpu_over, count(*) FILTER (max_mem > mem) AS n_mem_over,
       max(max_mem / mem) FILTER (mem > 0) AS max_mem_ratio
FROM task_usage
LEFT JOIN requests USING (job_id, task_index, start_us)
GROUP BY job_id
