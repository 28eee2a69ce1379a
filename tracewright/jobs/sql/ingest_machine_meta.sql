SELECT f[1] AS machine_id, f[2]::BIGINT AS ts, f[3] AS failure_domain_1, f[4] AS failure_domain_2,
       f[5]::INT AS cpu_count, f[6]::DOUBLE AS mem_size, f[7] AS status
FROM (${_judged_lines})
WHERE log_name = 'machine_meta' AND reason IS NULL
