WITH points AS (
    SELECT 1 AS pair, coalesce(mean_cpu, 0) AS x, coalesce(assigned_mem, 0) AS y FROM task_usage
    UNION ALL SELECT 2, coalesce(max_cpu, 0), coalesce(max_mem, 0) FROM task_usage
    UNION ALL SELECT 3, mean_cpu, assigned_mem FROM task_usage
    UNION ALL SELECT 4, max_cpu, max_mem FROM task_usage
),
coefficients AS (
    SELECT pair, corr(x, y) AS r
    FROM points
    WHERE x IS NOT NULL AND y IS NOT NULL
    GROUP BY pair
    HAVING min(x) < max(x) AND min(y) < max(y)
)
SELECT max(r) FILTER (pair = 1) AS corr_mean, max(r) FILTER (pair = 2) AS corr_max,
       max(r) FILTER (pair = 3) AS corr_mean_pairwise, max(r) FILTER (pair = 4) AS corr_max_pairwise
FROM coefficients
