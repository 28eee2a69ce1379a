SELECT e.*, count(DISTINCT (u.job_id, u.task_index)) AS n_tasks, max(max_cpu) AS peak_cpu, max(max_mem) AS peak_mem
FROM (SELECT DISTINCT job_id, task_index, machine_id, ts_us FROM task_events WHERE event_type = 2) e
JOIN task_usage u ON u.machine_id = e.machine_id AND u.start_us < e.ts_us AND e.ts_us < u.end_us
GROUP BY ALL
