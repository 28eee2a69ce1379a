WITH lengths AS (
    SELECT scheduling_class,
           (coalesce(end_us, (SELECT max(ts_us) FROM (${_timed_task_events}))) - start_us) // 60000000 AS minute,
           EXISTS (
               FROM task_events e
               WHERE e.job_id = r.job_id AND e.task_index = r.task_index AND e.ts_us = r.end_us AND e.event_type = 2
           ) AS evicted
    FROM (${_runs}) r
    WHERE start_us > 0
),
steps AS (
    SELECT scheduling_class, minute, (
        SELECT count(*)
        FROM lengths o
        WHERE o.scheduling_class IS NOT DISTINCT FROM l.scheduling_class AND o.minute >= l.minute
    ) AS n_at_risk, count(*) AS n_evicted
    FROM lengths l
    WHERE evicted
    GROUP BY scheduling_class, minute
)
SELECT *, product(1 - n_evicted / n_at_risk) OVER (PARTITION BY scheduling_class ORDER BY minute) AS survival
FROM steps
