SELECT level, scheduling_class, count(*) AS n_events, count(*) FILTER (event_type = 2) AS n_evictions,
       n_evictions / n_events AS probability,
       count(DISTINCT entity) FILTER (event_type = 2) / count(DISTINCT entity) AS entity_probability
FROM (${_events_by_level})
GROUP BY level, scheduling_class
ORDER BY level, scheduling_class NULLS FIRST
