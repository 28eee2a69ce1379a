SELECT e.*, CASE
    WHEN EXISTS (
        FROM (${_timed_machine_events}) m
        WHERE m.event_type = 1 AND m.machine_id = e.machine_id AND abs(m.ts_us - e.ts_us) <= 60000000
    ) THEN 'machine_removed'
    WHEN p.by_job_id IS NOT NULL THEN 'preempted'
    ELSE 'other'
END AS cause
FROM (${_evictions}) e
LEFT JOIN (${_preemptions}) p USING (job_id, task_index, ts_us)
