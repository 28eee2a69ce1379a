SELECT f[1]::BIGINT AS start_us, f[2]::BIGINT AS end_us, f[3]::BIGINT AS job_id, f[4]::INT AS task_index,
       f[5]::BIGINT AS machine_id, f[6]::DOUBLE AS mean_cpu, f[7]::DOUBLE AS canonical_mem,
       f[8]::DOUBLE AS assigned_mem, f[9]::DOUBLE AS cache_usage, f[10]::DOUBLE AS total_cache,
       f[11]::DOUBLE AS max_mem, f[12]::DOUBLE AS mean_disk_time, f[13]::DOUBLE AS mean_disk_space,
       f[14]::DOUBLE AS max_cpu, f[15]::DOUBLE AS max_disk_time, f[16]::DOUBLE AS cpi, f[17]::DOUBLE AS mai,
       f[18]::DOUBLE AS sample_portion, f[19]::INT AS agg_type, f[20]::DOUBLE AS sampled_cpu
FROM (${_judged_lines})
WHERE log_name = 'task_usage' AND reason IS NULL
