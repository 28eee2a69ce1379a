SELECT job_id, task_index, ts_us, min(machine_id) AS machine_id, min(priority) AS priority
FROM (${_timed_task_events})
WHERE event_type = 2
GROUP BY ALL
