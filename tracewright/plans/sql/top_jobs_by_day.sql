SELECT day, (row_number() OVER (PARTITION BY day ORDER BY round(cpu_seconds, 6) DESC, job_id))::INT AS place,
       job_id, cpu_seconds, cpu_seconds / nullif(sum(cpu_seconds) OVER (PARTITION BY day), 0) AS day_share
FROM (
    SELECT start_us // 86400000000 AS day, job_id, sum(mean_cpu * seconds) AS cpu_seconds
    FROM (${_usage_windows})
    GROUP BY ALL
)
QUALIFY place <= 10
