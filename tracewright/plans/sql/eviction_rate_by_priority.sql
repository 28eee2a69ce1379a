SELECT ['both', 'class', 'priority', 'all'][grouping(scheduling_class, priority) + 1] AS breakdown,
       scheduling_class, priority, count(*) AS n_events, count(*) FILTER (event_type = 2) AS n_evictions,
       n_evictions / n_events AS probability, count(DISTINCT (job_id, task_index)) AS n_tasks,
       count(DISTINCT (job_id, task_index)) FILTER (event_type = 2) AS n_evicted_tasks
FROM task_events
GROUP BY CUBE (scheduling_class, priority)
HAVING count(*) > 0
