SELECT m.machine_id, m.ts_us, count(r.job_id) AS n_tasks, count(DISTINCT r.job_id) AS n_jobs,
       coalesce(sum(m.ts_us - r.start_us), 0)::BIGINT AS lost_run_us
FROM (SELECT DISTINCT machine_id, ts_us FROM (${_timed_machine_events}) WHERE event_type = 1) m
LEFT JOIN (${_runs}) r
    ON r.machine_id = m.machine_id AND r.start_us < m.ts_us AND coalesce(r.end_us, 9223372036854775807) >= m.ts_us
GROUP BY m.machine_id, m.ts_us
