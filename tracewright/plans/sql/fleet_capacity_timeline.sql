WITH events AS (${_timed_machine_events}),
clock AS (SELECT unnest(generate_series(0, max(ts_us), 3600000000)) AS at_us FROM events),
states AS (
    SELECT at_us, machine_id,
           first(event_type ORDER BY ts_us DESC, event_type) FILTER (event_type IN (0, 1)) = 0 AS online,
           first(cpu_capacity ORDER BY ts_us DESC, cpu_capacity) FILTER (cpu_capacity IS NOT NULL) AS cpu,
           first(mem_capacity ORDER BY ts_us DESC, mem_capacity) FILTER (mem_capacity IS NOT NULL) AS mem
    FROM clock
    LEFT JOIN events ON ts_us <= at_us
    GROUP BY at_us, machine_id
)
SELECT at_us, count(*) FILTER (online) AS n_online,
       coalesce(sum(cpu) FILTER (online), 0) AS online_cpu, coalesce(sum(mem) FILTER (online), 0) AS online_mem
FROM states
GROUP BY at_us
