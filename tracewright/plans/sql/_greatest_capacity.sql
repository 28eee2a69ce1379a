SELECT machine_id, max(cpu_capacity) AS cpu_capacity FROM machine_events GROUP BY ALL
