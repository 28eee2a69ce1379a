WITH high AS (
    SELECT *, slot - row_number() OVER (PARTITION BY machine_id ORDER BY slot) AS series
    FROM (${_slot_loads})
    WHERE load - 0.8 > 1e-9
),
episodes AS (
    SELECT machine_id, min(slot) * 300000000 AS start_us, (max(slot) + 1) * 300000000 AS end_us, max(load) AS peak_load
    FROM high
    GROUP BY machine_id, series
)
SELECT *, (
    SELECT count(DISTINCT (job_id, task_index, ts_us))
    FROM task_events e
    WHERE e.event_type = 2 AND e.machine_id = p.machine_id AND e.ts_us >= p.start_us AND e.ts_us < p.end_us
) AS n_evictions
FROM episodes p
