SELECT machine_id, slot, sum(peak) / cpu_capacity AS load
FROM (
    SELECT machine_id, start_us // 300000000 AS slot, job_id, task_index, max(max_cpu) AS peak
    FROM task_usage
    WHERE max_cpu IS NOT NULL
    GROUP BY ALL
)
JOIN (${_greatest_capacity}) USING (machine_id)
WHERE cpu_capacity > 0
GROUP BY machine_id, slot, cpu_capacity
