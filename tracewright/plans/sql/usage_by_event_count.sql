SELECT n_rows * n_events AS event_count, avg(avg_max_cpu) AS avg_max_cpu, avg(avg_max_mem) AS avg_max_mem,
       count(*) AS n_windows
FROM (${_window_activity})
WHERE n_events > 0
GROUP BY event_count
ORDER BY event_count
