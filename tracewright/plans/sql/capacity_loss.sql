WITH events AS (${_timed_machine_events}),
losses AS (${machine_downtime}),
figures AS (
    SELECT (SELECT coalesce(sum(lost_cpu_us), 0) FROM losses) AS lost_cpu_us,
           (SELECT coalesce(sum(lost_cpu_us), 0) FROM losses WHERE after_remove) AS lost_after_remove,
           (SELECT max(ts_us) FROM events) AS horizon_us,
           (SELECT sum(cpu_capacity) FROM (SELECT DISTINCT machine_id, cpu_capacity FROM events)) AS total_cpu,
           (SELECT sum(capacity) FROM (${_first_capacity})) AS fleet_cpu
)
SELECT lost_cpu_us, horizon_us, total_cpu,
       100 * lost_cpu_us / nullif(horizon_us * total_cpu - lost_cpu_us, 0) AS pct_lost,
       100 * lost_after_remove / nullif(horizon_us * fleet_cpu, 0) AS pct_of_fleet
FROM figures
