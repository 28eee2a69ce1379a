SELECT job_id, task_index, machine_id, start_us, end_us, (end_us - start_us) / 1e6 AS seconds,
       coalesce(max(mean_cpu), 0) AS mean_cpu, coalesce(max(assigned_mem), 0) AS assigned_mem
FROM task_usage
WHERE end_us > start_us
GROUP BY job_id, task_index, machine_id, start_us, end_us
