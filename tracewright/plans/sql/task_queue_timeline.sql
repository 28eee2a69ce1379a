WITH states AS (
    SELECT ts_us, max(CASE WHEN event_type IN (1, 8) THEN 2 WHEN event_type IN (0, 7) THEN 1 ELSE 0 END) AS state,
           lead(ts_us, 1, 9223372036854775807) OVER (PARTITION BY job_id, task_index ORDER BY ts_us) AS until_us
    FROM (${_timed_task_events})
    WHERE event_type BETWEEN 0 AND 8
    GROUP BY job_id, task_index, ts_us
),
clock AS (SELECT unnest(generate_series(0, max(ts_us), 300000000)) AS at_us FROM states)
SELECT at_us, count(*) FILTER (state = 1) AS n_pending, count(*) FILTER (state = 2) AS n_running
FROM clock
LEFT JOIN (FROM states WHERE state > 0) ON ts_us <= at_us AND at_us < until_us
GROUP BY at_us
