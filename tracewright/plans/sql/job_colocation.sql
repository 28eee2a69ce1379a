WITH places AS (
    SELECT *, count(*) OVER (PARTITION BY job_id) AS n_places
    FROM (SELECT DISTINCT job_id, machine_id, start_us // 300000000 AS slot FROM task_usage)
)
SELECT a.job_id AS job_a, b.job_id AS job_b, count(*) AS n_shared, count(DISTINCT machine_id) AS n_machines,
       n_shared / (a.n_places + b.n_places - n_shared) AS jaccard
FROM places a
JOIN places b USING (machine_id, slot)
WHERE a.job_id < b.job_id
GROUP BY a.job_id, b.job_id, a.n_places, b.n_places
