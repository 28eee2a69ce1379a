WITH outcomes AS (
    SELECT e.*, min(l.ts_us) FILTER (l.event_type = 1) - e.ts_us AS gap_us,
           first(l.machine_id ORDER BY l.ts_us, l.machine_id NULLS LAST) FILTER (l.event_type = 1) AS placed_on,
           bool_or(l.event_type = 4) AS finished
    FROM (${_evictions}) e
    LEFT JOIN (${_timed_task_events}) l ON l.job_id = e.job_id AND l.task_index = e.task_index AND l.ts_us > e.ts_us
    GROUP BY e.job_id, e.task_index, e.ts_us, e.machine_id, e.priority
)
SELECT priority, count(*) AS n_evictions, count(gap_us) AS n_rescheduled,
       count(*) FILTER (placed_on = machine_id) AS n_same_machine, avg(gap_us) AS avg_gap_us,
       max(gap_us) AS max_gap_us, count(*) FILTER (finished) AS n_finished
FROM outcomes
GROUP BY priority
