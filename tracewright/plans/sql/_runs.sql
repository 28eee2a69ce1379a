WITH events AS (${_timed_task_events}),
starts AS (
    SELECT job_id, task_index, ts_us AS start_us, min(machine_id) AS machine_id, min(priority) AS priority,
           min(scheduling_class) AS scheduling_class, min(has_constraint) AS has_constraint,
           min(cpu_request) AS cpu_request, min(mem_request) AS mem_request
    FROM events
    WHERE event_type = 1
    GROUP BY ALL
)
SELECT s.*, e.ts_us AS end_us, e.event_type AS end_type
FROM starts s
LEFT JOIN events e
    ON e.job_id = s.job_id AND e.task_index = s.task_index AND e.ts_us > s.start_us AND e.event_type BETWEEN 1 AND 6
QUALIFY row_number() OVER (PARTITION BY s.job_id, s.task_index, s.start_us ORDER BY e.ts_us, e.event_type DESC) = 1
