SELECT f[1]::BIGINT AS ts_us, f[2]::INT AS missing_info, f[3]::BIGINT AS job_id, f[4]::INT AS task_index,
       f[5]::BIGINT AS machine_id, f[6]::INT AS event_type, f[7] AS user_name, f[8]::INT AS scheduling_class,
       f[9]::INT AS priority, f[10]::DOUBLE AS cpu_request, f[11]::DOUBLE AS mem_request,
       f[12]::DOUBLE AS disk_request, f[13]::INT AS has_constraint
FROM (${_judged_lines})
WHERE log_name = 'task_events' AND reason IS NULL
