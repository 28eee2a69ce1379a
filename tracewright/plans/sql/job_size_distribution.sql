WITH jobs AS (
    SELECT count(DISTINCT task_index) AS size, count(DISTINCT machine_id) AS machines,
           count(DISTINCT task_index) FILTER (event_type IN (2, 3, 5, 6)) AS interrupted
    FROM task_events
    GROUP BY job_id
)
SELECT pow(2, floor(log2(size)))::BIGINT AS size_from, count(*) AS n_jobs, sum(size)::BIGINT AS n_tasks,
       n_tasks / (SELECT sum(size) FROM jobs) AS task_share, avg(machines) AS avg_machines,
       sum(interrupted)::BIGINT AS n_interrupted
FROM jobs
GROUP BY size_from
