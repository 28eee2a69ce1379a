WITH pieces AS (
    SELECT *, least(up_us, (day + 1) * 86400000000) - greatest(down_us, day * 86400000000) AS overlap_us
    FROM (SELECT *, unnest(generate_series(down_us // 86400000000, up_us // 86400000000)) AS day
          FROM (${machine_downtime}))
)
SELECT day, count(*) AS n_outages, count(DISTINCT machine_id) AS n_machines, sum(overlap_us)::BIGINT AS downtime_us,
       sum(overlap_us * coalesce(cpu_capacity, 0)) AS lost_cpu_us
FROM pieces
WHERE overlap_us > 0
GROUP BY day
