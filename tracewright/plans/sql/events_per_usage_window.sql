SELECT machine_id, start_us, end_us, n_rows * n_events AS n_pairs, avg_max_cpu, avg_max_mem, n_events, n_evictions
FROM (${_window_activity})
WHERE n_events > 0
ORDER BY n_pairs DESC, machine_id, start_us, end_us
