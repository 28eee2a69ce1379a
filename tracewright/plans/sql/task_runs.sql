WITH attempts AS (
    SELECT *, row_number() OVER history AS run_no, lag(start_us, 1, -1) OVER history AS previous_us
    FROM (${_runs})
    WINDOW history AS (PARTITION BY job_id, task_index ORDER BY start_us)
)
SELECT job_id, task_index, run_no::INT AS run_no, machine_id, start_us, end_us, end_type,
       end_us - start_us AS duration_us,
       start_us - (
           SELECT max(ts_us)
           FROM task_events s
           WHERE s.job_id = r.job_id AND s.task_index = r.task_index AND s.event_type = 0
               AND s.ts_us <= r.start_us AND s.ts_us > r.previous_us
       ) AS wait_us
FROM attempts r
