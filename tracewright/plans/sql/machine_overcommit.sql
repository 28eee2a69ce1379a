WITH held AS (
    SELECT machine_id, start_us, coalesce(end_us, (SELECT max(ts_us) FROM (${_timed_task_events}))) AS until_us,
           coalesce(cpu_request, 0) AS cpu, coalesce(mem_request, 0) AS mem
    FROM (${_runs})
),
moments AS (
    SELECT machine_id, at_us, lead(at_us) OVER (PARTITION BY machine_id ORDER BY at_us) - at_us AS length_us
    FROM (SELECT machine_id, start_us AS at_us FROM held UNION SELECT machine_id, until_us FROM held)
),
levels AS (
    SELECT m.machine_id, at_us, length_us, count(*) AS tasks, sum(cpu) AS cpu, sum(mem) AS mem
    FROM moments m
    JOIN held h ON h.machine_id = m.machine_id AND h.start_us <= at_us AND at_us < h.until_us
    GROUP BY ALL
)
SELECT machine_id, max(tasks) AS peak_tasks, max(cpu) AS peak_cpu_request, max(mem) AS peak_mem_request, cpu_capacity,
       sum((cpu - cpu_capacity > 1e-9)::INT * length_us)::BIGINT AS over_us
FROM levels
LEFT JOIN (${_greatest_capacity}) USING (machine_id)
GROUP BY machine_id, cpu_capacity
