SELECT level, scheduling_class, count(*) AS n_events, count(DISTINCT entity) AS n_entities
FROM (${_events_by_level})
GROUP BY level, scheduling_class
ORDER BY level, scheduling_class NULLS FIRST
