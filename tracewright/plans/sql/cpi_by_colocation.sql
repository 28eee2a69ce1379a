WITH measured AS (
    SELECT *, geomean(cpi) OVER (PARTITION BY job_id) AS norm
    FROM (
        SELECT job_id, cpi,
               count(DISTINCT (job_id, task_index)) OVER (PARTITION BY machine_id, start_us // 300000000) AS n_tasks
        FROM task_usage
    )
    WHERE cpi > 0
)
SELECT n_tasks, count(*) AS n_rows, avg(cpi) AS avg_cpi, geomean(cpi / norm) AS slowdown
FROM measured
GROUP BY n_tasks
