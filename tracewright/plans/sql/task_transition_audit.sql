WITH steps AS (
    SELECT event_type AS to_type, lag(event_type) OVER (
        PARTITION BY job_id, task_index ORDER BY ts_us, list_position([2, 3, 4, 5, 6, 0, 7, 1, 8], event_type)
    ) AS from_type
    FROM (SELECT DISTINCT job_id, task_index, ts_us, event_type FROM task_events WHERE event_type BETWEEN 0 AND 8)
)
SELECT from_type, to_type, count(*) AS n, n / sum(n) OVER (PARTITION BY from_type) AS share,
       CASE WHEN from_type IS NULL OR from_type BETWEEN 2 AND 6 THEN to_type = 0
            WHEN from_type IN (0, 7) THEN to_type IN (1, 3, 5, 6, 7)
            ELSE to_type IN (2, 3, 4, 5, 6, 8) END AS legal
FROM steps
GROUP BY from_type, to_type
