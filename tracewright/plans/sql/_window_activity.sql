WITH windows AS (
    SELECT machine_id, start_us, end_us, count(*) AS n_rows, avg(max_cpu) AS avg_max_cpu, avg(max_mem) AS avg_max_mem
    FROM task_usage
    GROUP BY ALL
)
SELECT w.*, count(e.ts_us) AS n_events, count(*) FILTER (e.event_type = 2) AS n_evictions
FROM windows w
LEFT JOIN task_events e ON e.machine_id = w.machine_id AND w.start_us < e.ts_us AND e.ts_us < w.end_us
GROUP BY ALL
