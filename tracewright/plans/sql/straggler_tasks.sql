WITH events AS (FROM (${_timed_task_events}) WHERE ts_us > 0),
timed AS (
    SELECT job_id, task_index, s.machine_id, f.finish_us - s.ts_us AS duration_us
    FROM (SELECT job_id, task_index, min(ts_us) AS finish_us FROM events WHERE event_type = 4 GROUP BY ALL) f
    JOIN events s USING (job_id, task_index)
    WHERE s.event_type = 1 AND s.ts_us < f.finish_us
    QUALIFY row_number() OVER (PARTITION BY job_id, task_index ORDER BY s.ts_us DESC, s.machine_id NULLS LAST) = 1
)
SELECT *, duration_us / median_us AS slowdown
FROM timed
JOIN (
    SELECT job_id, median(duration_us::DOUBLE) AS median_us FROM timed GROUP BY ALL HAVING count(*) >= 5
) USING (job_id)
WHERE duration_us > 1.5 * median_us
