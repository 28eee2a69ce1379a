WITH RECURSIVE preemptions AS (${_preemptions}),
linked AS (
    SELECT *, (
        SELECT max(e.ts_us)
        FROM (${_evictions}) e
        WHERE e.job_id = p.by_job_id AND e.task_index = p.by_task_index AND e.ts_us < p.ts_us
    ) AS parent_us
    FROM preemptions p
),
chains AS (
    SELECT l.*, 1 AS depth, l.by_job_id AS root_job_id, l.by_task_index AS root_task_index
    FROM linked l
    ANTI JOIN preemptions p ON p.job_id = l.by_job_id AND p.task_index = l.by_task_index AND p.ts_us = l.parent_us
    UNION ALL
    SELECT l.*, p.depth + 1, p.root_job_id, p.root_task_index
    FROM linked l
    JOIN chains p ON p.job_id = l.by_job_id AND p.task_index = l.by_task_index AND p.ts_us = l.parent_us
)
SELECT * EXCLUDE (parent_us) FROM chains
