WITH per_job AS (
    SELECT 'probability' AS figure, scheduling_class, job_id, count_if(event_type = 2) AS part, count(*) AS whole
    FROM task_events
    GROUP BY ALL
    UNION ALL
    SELECT 'pct_of_jobs', NULL, job_id,
           100 * (count(DISTINCT task_index) > 1 AND count(DISTINCT [machine_id]) > 1)::INT, 1
    FROM task_events
    GROUP BY job_id
    UNION ALL
    SELECT 'pct_interrupted', NULL, job_id,
           100 * count(DISTINCT task_index) FILTER (event_type IN (2, 3, 5, 6)), count(DISTINCT task_index)
    FROM task_events
    GROUP BY job_id
),
points AS (
    SELECT 'corr_mean' AS figure, job_id, coalesce(mean_cpu, 0) AS x, coalesce(assigned_mem, 0) AS y FROM task_usage
    UNION ALL SELECT 'corr_max', job_id, coalesce(max_cpu, 0), coalesce(max_mem, 0) FROM task_usage
),
replicates AS (
    SELECT figure, scheduling_class, job_id, sum(part) OVER every / sum(whole) OVER every AS estimate,
           sum(part) OVER rest / sum(whole) OVER rest AS replicate
    FROM per_job
    WINDOW every AS (PARTITION BY figure, scheduling_class),
        rest AS (every ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
    UNION ALL
    SELECT DISTINCT ON (figure, job_id) figure, NULL, job_id,
           nullif(corr(x, y) OVER every, 'nan'), nullif(corr(x, y) OVER rest, 'nan')
    FROM points
    WINDOW every AS (PARTITION BY figure),
        rest AS (every ORDER BY job_id RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP)
),
judged AS (
    SELECT *, count(*) OVER every > 1 AND count(replicate) OVER every = count(*) OVER every AS defined,
           max(abs(replicate - estimate)) OVER every - abs(replicate - estimate) <= 1e-9 AS farthest
    FROM replicates
    WINDOW every AS (PARTITION BY figure, scheduling_class)
)
SELECT figure, scheduling_class, max(estimate) AS estimate, count(job_id) AS n_jobs,
       sqrt((n_jobs - 1) * var_pop(replicate) FILTER (defined)) AS std_error,
       min(replicate) FILTER (defined) AS lowest, max(replicate) FILTER (defined) AS highest,
       min(job_id) FILTER (defined AND farthest) AS top_job_id
FROM judged
FULL JOIN (SELECT unnest(['pct_of_jobs', 'pct_interrupted', 'corr_mean', 'corr_max']) AS figure) USING (figure)
GROUP BY figure, scheduling_class
