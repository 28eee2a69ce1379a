SELECT count(*) AS n_windows, count(*) FILTER (n_evictions > 0) AS n_with_eviction,
       nullif(corr(n_evictions, avg_max_cpu), 'NaN') AS corr_cpu,
       nullif(corr(n_evictions, avg_max_mem), 'NaN') AS corr_mem
FROM (${_window_activity})
