WITH jobs AS (
    SELECT job_id, first(user_name ORDER BY ts_us, user_name) FILTER (user_name IS NOT NULL) AS user_name,
           min(ts_us) FILTER (event_type = 0) AS submit_us, min(ts_us) FILTER (event_type = 1) AS schedule_us,
           max(ts_us) FILTER (event_type BETWEEN 2 AND 6) AS last_end_us,
           last(event_type ORDER BY ts_us, event_type) FILTER (event_type BETWEEN 2 AND 6) AS last_end_type,
           coalesce(max(ts_us) FILTER (event_type IN (0, 1)), -1) <= last_end_us AS ended
    FROM job_events
    WHERE ts_us < 9223372036854775807
    GROUP BY job_id
),
tasks AS (
    SELECT job_id, count(DISTINCT task_index) AS n_tasks,
           count(DISTINCT task_index) FILTER (event_type = 4) AS n_finished,
           count(DISTINCT task_index) FILTER (event_type = 2) AS n_evicted,
           count(DISTINCT task_index) FILTER (event_type = 3) AS n_failed
    FROM (${_timed_task_events})
    GROUP BY job_id
)
SELECT job_id, user_name, submit_us, schedule_us, if(ended, last_end_us, NULL) AS end_us,
       if(ended, last_end_type, NULL) AS end_type, end_us - schedule_us AS runtime_us,
       coalesce(n_tasks, 0) AS n_tasks, coalesce(n_finished, 0) AS n_finished,
       coalesce(n_evicted, 0) AS n_evicted, coalesce(n_failed, 0) AS n_failed
FROM jobs
FULL JOIN tasks USING (job_id)
