SELECT platform_id, count(*) AS n_machines, count(*) FILTER (a.n_failures > 0) AS n_failed_machines,
       sum(a.n_failures)::BIGINT AS n_failures,
       sum(uptime_us) / nullif(sum(uptime_us + downtime_us), 0) AS availability,
       sum(uptime_us) / nullif(sum(a.n_failures), 0) AS mtbf_us
FROM (${machine_availability}) a
LEFT JOIN (
    SELECT machine_id, first(platform_id ORDER BY ts_us DESC, platform_id) AS platform_id
    FROM machine_events
    WHERE platform_id IS NOT NULL
    GROUP BY machine_id
) USING (machine_id)
GROUP BY platform_id
