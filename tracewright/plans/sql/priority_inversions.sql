WITH events AS (FROM (${_timed_task_events}) WHERE ts_us > 0),
placements AS (
    SELECT job_id, task_index, ts_us AS placed_us, min(priority) AS priority,
           lag(ts_us, 1, -1) OVER (PARTITION BY job_id, task_index ORDER BY ts_us) AS previous_us
    FROM events
    WHERE event_type = 1
    GROUP BY job_id, task_index, ts_us
),
waits AS (
    SELECT job_id, task_index, placed_us, max(s.ts_us) AS submit_us, p.priority
    FROM placements p
    JOIN events s USING (job_id, task_index)
    WHERE s.event_type = 0 AND s.ts_us <= placed_us AND s.ts_us > previous_us
    GROUP BY ALL
)
SELECT w.*, count(o.priority) AS n_overtakers, min(o.priority) AS lowest_priority
FROM waits w
LEFT JOIN placements o ON o.placed_us > w.submit_us AND o.placed_us < w.placed_us AND o.priority < w.priority
GROUP BY ALL
