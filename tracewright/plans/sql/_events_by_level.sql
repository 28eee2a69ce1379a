SELECT 'job' AS level, scheduling_class, event_type, [job_id] AS entity FROM job_events
UNION ALL
SELECT 'task', scheduling_class, event_type, [job_id, task_index] FROM task_events
