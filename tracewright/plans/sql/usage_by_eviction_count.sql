SELECT n_evictions, avg(avg_max_cpu) AS avg_max_cpu, avg(avg_max_mem) AS avg_max_mem, count(*) AS n_windows
FROM (${_window_activity})
GROUP BY n_evictions
ORDER BY n_evictions
