WITH spans AS (
    SELECT job_id, task_index, machine_id, start_us,
           coalesce(end_us, (SELECT max(end_us) FROM task_usage)) AS end_us, 'unmeasured' AS kind_if_alone
    FROM (${_runs})
    WHERE machine_id IS NOT NULL
    UNION ALL
    SELECT job_id, task_index, machine_id, start_us, end_us, 'unexplained' FROM task_usage
),
steps AS (
    SELECT *, lead(at_us) OVER (PARTITION BY job_id, task_index, machine_id ORDER BY at_us) AS until_us,
           row_number() OVER (PARTITION BY job_id, task_index, machine_id ORDER BY at_us) AS place
    FROM (SELECT DISTINCT job_id, task_index, machine_id, unnest([start_us, end_us]) AS at_us FROM spans)
),
disputed AS (
    SELECT job_id, task_index, machine_id, at_us, until_us, place, min(kind_if_alone) AS kind
    FROM steps
    JOIN spans USING (job_id, task_index, machine_id)
    WHERE at_us >= start_us AND at_us < end_us
    GROUP BY ALL
    HAVING count(DISTINCT kind_if_alone) = 1
)
SELECT job_id, task_index, machine_id, min(at_us) AS from_us, max(until_us) AS to_us, kind
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY job_id, task_index, machine_id, kind ORDER BY at_us) AS stretch
    FROM disputed
)
GROUP BY job_id, task_index, machine_id, kind, stretch
HAVING to_us - from_us > 1000000
