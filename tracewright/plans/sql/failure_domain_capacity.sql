WITH machines AS (
    SELECT first(failure_domain_1 ORDER BY ts DESC, failure_domain_1)
               FILTER (failure_domain_1 IS NOT NULL) AS zone_name,
           first(failure_domain_2 ORDER BY ts DESC, failure_domain_2)
               FILTER (failure_domain_2 IS NOT NULL) AS rack_name,
           first(cpu_count ORDER BY ts DESC, cpu_count) FILTER (cpu_count IS NOT NULL) AS cpus,
           first(mem_size ORDER BY ts DESC, mem_size) FILTER (mem_size IS NOT NULL) AS mem
    FROM machine_meta
    GROUP BY machine_id
)
SELECT CASE grouping(zone_name, rack_name) WHEN 0 THEN 'rack' WHEN 1 THEN 'zone' ELSE 'all' END AS level,
       zone_name AS failure_domain_1, rack_name AS failure_domain_2, count(*) AS n_machines,
       sum(cpus)::BIGINT AS total_cpus, avg(cpus) AS avg_cpu_count, avg(mem) AS avg_mem_size,
       sum(cpus) / (SELECT nullif(sum(cpus), 0) FROM machines) AS cpu_share
FROM machines
GROUP BY ROLLUP (zone_name, rack_name)
