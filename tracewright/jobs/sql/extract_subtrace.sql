WITH of_jobs AS (
    FROM (
        SELECT 'job_events' AS log_name, job_id AS entity_id, ts_us, NULL AS machine_id FROM job_events
        UNION ALL SELECT 'task_events', job_id, ts_us, machine_id FROM task_events
        UNION ALL SELECT 'task_usage', job_id, start_us, machine_id FROM task_usage
    )
    WHERE ('0x' || md5(entity_id::VARCHAR)[:8])::BIGINT < 0.1 * 2 ** 32
)
SELECT log_name, entity_id, count(*) AS n_rows, min(ts_us) AS first_us, max(ts_us) AS last_us
FROM (
    FROM of_jobs
    UNION ALL
    SELECT 'machine_events', machine_id, ts_us, machine_id
    FROM machine_events
    WHERE machine_id IN (SELECT machine_id FROM of_jobs)
)
GROUP BY ALL
