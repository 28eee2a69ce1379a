WITH spans AS (
    SELECT start_us, coalesce(end_us, (SELECT max(ts_us) FROM (${_timed_task_events}))) AS end_us,
           cpu_request, mem_request
    FROM (${_runs})
    UNION ALL BY NAME
    SELECT start_us, end_us, mean_cpu, assigned_mem FROM (${_usage_windows})
),
pieces AS (
    SELECT *, (least(end_us, (hour + 1) * 3600000000) - greatest(start_us, hour * 3600000000)) / 3600000000 AS hours
    FROM (SELECT *, unnest(generate_series(start_us // 3600000000, end_us // 3600000000)) AS hour FROM spans)
)
SELECT hour, coalesce(sum(cpu_request * hours), 0) AS cpu_requested, coalesce(sum(mean_cpu * hours), 0) AS cpu_used,
       coalesce(sum(mem_request * hours), 0) AS mem_requested, coalesce(sum(assigned_mem * hours), 0) AS mem_used,
       cpu_used / nullif(cpu_requested, 0) AS cpu_used_share, mem_used / nullif(mem_requested, 0) AS mem_used_share
FROM pieces
WHERE hours > 0
GROUP BY hour
