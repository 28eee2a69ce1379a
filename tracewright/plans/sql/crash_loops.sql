WITH endings AS (
    SELECT job_id, task_index, ts_us, max(event_type) AS end_type, min(machine_id) AS machine_id
    FROM (${_timed_task_events})
    WHERE event_type BETWEEN 2 AND 6
    GROUP BY ALL
),
numbered AS (
    SELECT *, count(*) FILTER (end_type <> 3) OVER history AS series, lead(end_type) OVER history AS following_type
    FROM endings
    WINDOW history AS (PARTITION BY job_id, task_index ORDER BY ts_us)
)
SELECT job_id, task_index, min(ts_us) AS first_us, max(ts_us) AS last_us, count(*) AS n_failures,
       count(DISTINCT machine_id) AS n_machines, last(following_type ORDER BY ts_us) AS next_type
FROM numbered
WHERE end_type = 3
GROUP BY job_id, task_index, series
HAVING count(*) >= 3
