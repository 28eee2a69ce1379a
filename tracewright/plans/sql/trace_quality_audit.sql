WITH checks (log_name, rule, failed) AS (
    SELECT 'machine_events', 'repeated_row', row_number() OVER (PARTITION BY t) > 1 FROM machine_events t
    UNION ALL SELECT 'job_events', 'repeated_row', row_number() OVER (PARTITION BY t) > 1 FROM job_events t
    UNION ALL SELECT 'task_events', 'repeated_row', row_number() OVER (PARTITION BY t) > 1 FROM task_events t
    UNION ALL SELECT 'task_usage', 'repeated_row', row_number() OVER (PARTITION BY t) > 1 FROM task_usage t
    UNION ALL SELECT 'machine_meta', 'repeated_row', row_number() OVER (PARTITION BY t) > 1 FROM machine_meta t
    UNION ALL SELECT 'machine_events', 'unknown_event_type', event_type NOT BETWEEN 0 AND 2 FROM machine_events
    UNION ALL SELECT 'job_events', 'unknown_event_type', event_type NOT BETWEEN 0 AND 8 FROM job_events
    UNION ALL SELECT 'task_events', 'unknown_event_type', event_type NOT BETWEEN 0 AND 8 FROM task_events
    UNION ALL SELECT 'machine_events', 'after_trace', ts_us = 9223372036854775807 FROM machine_events
    UNION ALL SELECT 'job_events', 'after_trace', ts_us = 9223372036854775807 FROM job_events
    UNION ALL SELECT 'task_events', 'after_trace', ts_us = 9223372036854775807 FROM task_events
    UNION ALL SELECT 'machine_events', 'bad_capacity', (cpu_capacity BETWEEN 0 AND 1) IS NOT TRUE FROM machine_events
    UNION ALL SELECT 'task_usage', 'bad_window', end_us <= start_us FROM task_usage
    UNION ALL SELECT 'task_events', 'unknown_job', job_id NOT IN (SELECT job_id FROM job_events) FROM task_events
    UNION ALL
    SELECT 'task_events', 'unknown_machine',
           machine_id IS NOT NULL AND machine_id NOT IN (SELECT machine_id FROM machine_events)
    FROM task_events
    UNION ALL
    SELECT 'task_usage', 'unknown_machine', machine_id NOT IN (SELECT machine_id FROM machine_events)
    FROM task_usage
    UNION ALL
    SELECT 'task_usage', 'unknown_task',
           NOT EXISTS (FROM task_events e WHERE e.job_id = u.job_id AND e.task_index = u.task_index)
    FROM task_usage u
),
rules (log_name, rule) AS (
    SELECT 'machine_events', unnest(['repeated_row', 'unknown_event_type', 'after_trace', 'bad_capacity'])
    UNION ALL SELECT 'job_events', unnest(['repeated_row', 'unknown_event_type', 'after_trace'])
    UNION ALL SELECT 'task_events', unnest(['repeated_row', 'unknown_event_type', 'after_trace'])
    UNION ALL SELECT 'task_events', unnest(['unknown_machine', 'unknown_job'])
    UNION ALL SELECT 'task_usage', unnest(['repeated_row', 'bad_window', 'unknown_machine', 'unknown_task'])
    UNION ALL SELECT 'machine_meta', 'repeated_row'
)
SELECT log_name, rule, count(failed) AS n_rows, count(*) FILTER (failed) AS n_failed
FROM rules
LEFT JOIN checks USING (log_name, rule)
GROUP BY log_name, rule
