FROM task_events
UNION ALL
(FROM (${ingest_task_events}) EXCEPT FROM task_events)
