WITH decided AS (SELECT *, end_type = 3 AS failed FROM (${_runs}) WHERE machine_id IS NOT NULL AND end_type IN (3, 4)),
compared AS (
    SELECT *, (SELECT avg(o.failed::INT) FROM decided o WHERE o.job_id = r.job_id AND o.machine_id <> r.machine_id) AS p
    FROM decided r
)
SELECT machine_id, count(*) AS n_runs, count(*) FILTER (failed) AS n_failed,
       count(DISTINCT job_id) FILTER (failed) AS n_failed_jobs, sum(p) AS expected,
       (n_failed + 1) / (expected + 1) AS excess_ratio
FROM compared
WHERE p IS NOT NULL
GROUP BY machine_id
