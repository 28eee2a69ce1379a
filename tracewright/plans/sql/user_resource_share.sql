SELECT user_name, count(DISTINCT job_id) AS n_jobs, sum(mean_cpu * seconds) AS cpu_seconds,
       sum(assigned_mem * seconds) AS mem_seconds, cpu_seconds / nullif(sum(cpu_seconds) OVER (), 0) AS cpu_share,
       mem_seconds / nullif(sum(mem_seconds) OVER (), 0) AS mem_share
FROM (${_usage_windows})
LEFT JOIN (
    SELECT job_id, first(user_name ORDER BY ts_us, user_name) AS user_name
    FROM job_events
    WHERE user_name IS NOT NULL
    GROUP BY job_id
) USING (job_id)
GROUP BY user_name
