SELECT start_us // 86400000000 AS day, count(*) AS n_rows, sum(copies - 1)::BIGINT AS n_dropped,
       count(DISTINCT (job_id, task_index)) AS n_tasks, min(start_us) AS min_start_us, max(end_us) AS max_end_us,
       sum(mean_cpu) AS sum_mean_cpu
FROM (SELECT *, count(*) AS copies FROM task_usage GROUP BY ALL)
GROUP BY day
