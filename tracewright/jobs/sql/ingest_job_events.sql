SELECT f[1]::BIGINT AS ts_us, f[2]::INT AS missing_info, f[3]::BIGINT AS job_id, f[4]::INT AS event_type,
       f[5] AS user_name, f[6]::INT AS scheduling_class, f[7] AS job_name, f[8] AS logical_job_name
FROM (${_judged_lines})
WHERE log_name = 'job_events' AND reason IS NULL
