SELECT f[1]::BIGINT AS ts_us, f[2]::BIGINT AS machine_id, f[3]::INT AS event_type, f[4] AS platform_id,
       f[5]::DOUBLE AS cpu_capacity, f[6]::DOUBLE AS mem_capacity
FROM (${_judged_lines})
WHERE log_name = 'machine_events' AND reason IS NULL
