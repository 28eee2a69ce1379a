WITH spaced AS (
    SELECT *, ts_us - lag(ts_us) OVER (PARTITION BY machine_id ORDER BY ts_us) AS gap_us
    FROM (
        SELECT DISTINCT machine_id, ts_us, job_id, task_index, event_type
        FROM (${_timed_task_events})
        WHERE event_type IN (2, 3, 5, 6) AND machine_id IS NOT NULL
    )
)
SELECT machine_id, min(ts_us) AS first_us, max(ts_us) AS last_us, count(*) AS n_interruptions,
       count(*) FILTER (event_type = 2) AS n_evictions, count(DISTINCT job_id) AS n_jobs
FROM (SELECT *, count(*) FILTER (gap_us > 300000000) OVER (PARTITION BY machine_id ORDER BY ts_us) AS burst FROM spaced)
GROUP BY machine_id, burst
HAVING count(*) >= 3
