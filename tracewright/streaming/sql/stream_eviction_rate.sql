SELECT ts_us // 3600000000 AS hour, scheduling_class, count(*) AS n_events,
       count(*) FILTER (event_type = 2) AS n_evictions, n_evictions / n_events AS probability
FROM (${_timed_task_events})
GROUP BY hour, scheduling_class
