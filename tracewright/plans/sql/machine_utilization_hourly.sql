WITH pieces AS (
    SELECT *, least(end_us, (hour + 1) * 3600000000) - greatest(start_us, hour * 3600000000) AS overlap_us
    FROM (SELECT *, unnest(generate_series(start_us // 3600000000, end_us // 3600000000)) AS hour
          FROM (${_usage_windows}))
),
hours AS (
    SELECT machine_id, hour, count(DISTINCT (job_id, task_index)) AS n_tasks,
           sum(mean_cpu * overlap_us) / 3600000000 AS cpu_used, sum(assigned_mem * overlap_us) / 3600000000 AS mem_used
    FROM pieces
    WHERE overlap_us > 0
    GROUP BY machine_id, hour
)
SELECT *, cpu_used / nullif(cpu_capacity, 0) AS cpu_utilization
FROM (
    SELECT h.*, first(e.cpu_capacity ORDER BY e.ts_us DESC, e.cpu_capacity) AS cpu_capacity
    FROM hours h
    LEFT JOIN machine_events e
        ON e.machine_id = h.machine_id AND e.ts_us < (h.hour + 1) * 3600000000 AND e.cpu_capacity IS NOT NULL
    GROUP BY ALL
)
