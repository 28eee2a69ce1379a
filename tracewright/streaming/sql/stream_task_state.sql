SELECT job_id, task_index, min(ts_us) OVER (PARTITION BY job_id, task_index) AS first_us, ts_us AS last_us,
       event_type, machine_id,
       CASE WHEN event_type IN (0, 7) THEN 'pending' WHEN event_type IN (1, 8) THEN 'running' ELSE 'ended' END AS state
FROM (${_timed_task_events})
WHERE event_type BETWEEN 0 AND 8
QUALIFY row_number() OVER (
    PARTITION BY job_id, task_index
    ORDER BY ts_us DESC, list_position([2, 3, 4, 5, 6, 0, 7, 1, 8], event_type) DESC, machine_id NULLS LAST
) = 1
