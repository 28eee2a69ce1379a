SELECT machine_id, first(cpu_capacity ORDER BY ts_us, cpu_capacity) AS capacity
FROM events
WHERE cpu_capacity IS NOT NULL
GROUP BY ALL
