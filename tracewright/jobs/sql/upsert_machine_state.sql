SELECT machine_id, max(ts_us) AS last_us,
       first(event_type ORDER BY ts_us DESC, event_type) FILTER (event_type IN (0, 1)) = 0 AS online,
       first(cpu_capacity ORDER BY ts_us DESC, cpu_capacity) FILTER (cpu_capacity IS NOT NULL) AS cpu_capacity,
       first(mem_capacity ORDER BY ts_us DESC, mem_capacity) FILTER (mem_capacity IS NOT NULL) AS mem_capacity
FROM (FROM machine_events UNION ALL FROM (${ingest_machine_events}))
WHERE ts_us < 9223372036854775807
GROUP BY machine_id
