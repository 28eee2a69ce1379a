WITH attempts AS (SELECT * REPLACE (coalesce(end_us, 9223372036854775807) AS end_us) FROM (${_runs}))
SELECT job_id, r.task_index, r.start_us, machine_id, count(DISTINCT o.task_index) AS n_other_tasks,
       min(greatest(r.start_us, o.start_us)) AS first_overlap_us
FROM attempts r
JOIN attempts o USING (job_id, machine_id)
WHERE r.has_constraint = 1 AND o.task_index <> r.task_index AND r.start_us < o.end_us AND o.start_us < r.end_us
GROUP BY job_id, r.task_index, r.start_us, machine_id
