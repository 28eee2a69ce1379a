WITH events AS (${_timed_machine_events}),
removes AS (
    SELECT machine_id, ts_us, (
        SELECT min(a.ts_us) FROM events a WHERE a.machine_id = r.machine_id AND a.event_type = 0 AND a.ts_us >= r.ts_us
    ) AS up_us
    FROM events r
    WHERE event_type = 1
)
SELECT machine_id, min(ts_us) AS down_us, up_us, up_us - down_us AS downtime_us
FROM removes
GROUP BY machine_id, up_us
