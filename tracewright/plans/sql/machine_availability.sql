WITH events AS (${_timed_machine_events}),
observed AS (
    SELECT machine_id, ts_us, event_type
    FROM (SELECT DISTINCT machine_id, ts_us, event_type FROM events WHERE event_type IN (0, 1))
    QUALIFY min(event_type) OVER (PARTITION BY machine_id ORDER BY ts_us, event_type DESC) = 0
),
changes AS (
    FROM observed
    QUALIFY event_type IS DISTINCT FROM lag(event_type) OVER (PARTITION BY machine_id ORDER BY ts_us, event_type DESC)
),
periods AS (
    SELECT machine_id, event_type = 0 AS is_up,
           lead(ts_us) OVER (PARTITION BY machine_id ORDER BY ts_us, event_type DESC) AS next_us,
           coalesce(next_us, (SELECT max(ts_us) FROM events)) - ts_us AS length_us
    FROM changes
)
SELECT machine_id, sum(length_us) FILTER (is_up)::BIGINT AS uptime_us,
       coalesce(sum(length_us) FILTER (NOT is_up), 0)::BIGINT AS downtime_us,
       count(*) FILTER (NOT is_up) AS n_failures,
       uptime_us / nullif(uptime_us + downtime_us, 0) AS availability,
       uptime_us / nullif(n_failures, 0) AS mtbf_us,
       avg(length_us) FILTER (NOT is_up AND next_us IS NOT NULL) AS mttr_us
FROM periods
GROUP BY machine_id
