SELECT job_id, count(*) AS n_places, count(*) FILTER (n_others > 0) AS n_shared_places,
       avg(n_others) AS avg_cotenants, max(n_others) AS max_cotenants
FROM (
    SELECT job_id, count(*) OVER (PARTITION BY machine_id, slot) - 1 AS n_others
    FROM (SELECT DISTINCT job_id, machine_id, start_us // 300000000 AS slot FROM task_usage)
)
GROUP BY job_id
