SELECT machine_id, lag(ts_us) OVER history AS down_us, ts_us AS up_us, up_us - down_us AS downtime_us, cpu_capacity,
       downtime_us * cpu_capacity AS lost_cpu_us, lag(event_type) OVER history = 1 AS after_remove
FROM (${_timed_machine_events})
WHERE event_type <> 2 AND ts_us <> 0
WINDOW history AS (PARTITION BY machine_id ORDER BY ts_us, event_type DESC, cpu_capacity NULLS LAST)
QUALIFY event_type = 0 AND down_us IS NOT NULL
