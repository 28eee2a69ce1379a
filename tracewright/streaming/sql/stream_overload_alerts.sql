SELECT machine_id, from_us, count(*) AS n_windows, sum(mean_cpu * seconds) / 900 / cpu_capacity AS cpu_load
FROM (SELECT *, (start_us // 300000000 - unnest([0, 1, 2])) * 300000000 AS from_us FROM (${_usage_windows}))
JOIN (${_greatest_capacity}) USING (machine_id)
WHERE from_us >= 0 AND cpu_capacity > 0
GROUP BY machine_id, from_us, cpu_capacity
HAVING cpu_load - 0.5 > 1e-9
