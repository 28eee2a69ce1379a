SELECT least(floor(10 * load + 1e-9), 10)::INT AS band, count(*) AS n_slots, count(evicted) AS n_with_eviction,
       n_with_eviction / n_slots AS probability
FROM (${_slot_loads})
LEFT JOIN (
    SELECT DISTINCT machine_id, ts_us // 300000000 AS slot, true AS evicted FROM task_events WHERE event_type = 2
) USING (machine_id, slot)
GROUP BY band
