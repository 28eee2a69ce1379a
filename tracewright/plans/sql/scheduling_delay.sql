WITH events AS (FROM (${_timed_task_events}) WHERE ts_us > 0),
placements AS (
    SELECT job_id, task_index, ts_us, min(priority) AS priority,
           lag(ts_us, 1, -1) OVER (PARTITION BY job_id, task_index ORDER BY ts_us) AS previous_us
    FROM events
    WHERE event_type = 1
    GROUP BY job_id, task_index, ts_us
),
waits AS (
    SELECT p.priority, p.ts_us - max(s.ts_us) AS wait_us
    FROM placements p
    JOIN events s USING (job_id, task_index)
    WHERE s.event_type = 0 AND s.ts_us <= p.ts_us AND s.ts_us > p.previous_us
    GROUP BY job_id, task_index, p.ts_us, p.priority
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY priority ORDER BY wait_us) AS up_to,
           count(*) OVER (PARTITION BY priority) AS n
    FROM waits
)
SELECT priority, count(*) AS n_waits, avg(wait_us) AS avg_us,
       min(wait_us) FILTER (100 * up_to >= 50 * n) AS p50_us,
       min(wait_us) FILTER (100 * up_to >= 90 * n) AS p90_us,
       min(wait_us) FILTER (100 * up_to >= 99 * n) AS p99_us,
       max(wait_us) AS max_us
FROM ranked
GROUP BY priority
