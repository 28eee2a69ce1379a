SELECT e.job_id, e.task_index, e.ts_us, p.job_id AS by_job_id, p.task_index AS by_task_index
FROM (${_evictions}) e
JOIN (${_timed_task_events}) p
    ON p.event_type = 1 AND p.machine_id = e.machine_id AND p.priority > e.priority
    AND p.ts_us - e.ts_us BETWEEN 0 AND 1000000 AND (p.job_id <> e.job_id OR p.task_index <> e.task_index)
QUALIFY row_number() OVER (PARTITION BY e.job_id, e.task_index, e.ts_us ORDER BY p.ts_us, p.job_id, p.task_index) = 1
