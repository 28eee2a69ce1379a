WITH outcomes AS (
    SELECT w.*, first(e.event_type ORDER BY e.ts_us, e.event_type DESC) AS end_type
    FROM (${_usage_windows}) w
    LEFT JOIN (${_timed_task_events}) e
        ON e.job_id = w.job_id AND e.task_index = w.task_index AND e.ts_us > w.start_us AND e.event_type BETWEEN 2 AND 6
    GROUP BY ALL
)
SELECT end_type, count(*) AS n_windows, count(DISTINCT (job_id, task_index)) AS n_tasks,
       sum(mean_cpu * seconds) AS cpu_seconds, cpu_seconds / nullif(sum(cpu_seconds) OVER (), 0) AS share
FROM outcomes
GROUP BY end_type
