WITH points AS (
    SELECT pair, x, y, round(x, 9) AS rx, round(y, 9) AS ry
    FROM (${_request_usage_points})
    WHERE x IS NOT NULL AND y IS NOT NULL
),
ranked AS (
    SELECT *,
           (rank() OVER (PARTITION BY pair ORDER BY rx) + count(*) OVER (PARTITION BY pair ORDER BY rx)) / 2 AS x_rank,
           (rank() OVER (PARTITION BY pair ORDER BY ry) + count(*) OVER (PARTITION BY pair ORDER BY ry)) / 2 AS y_rank
    FROM points
),
pairs AS (
    SELECT unnest(['cpu_request:mean_cpu', 'cpu_request:max_cpu', 'mem_request:assigned_mem', 'mem_request:max_mem'])
        AS pair
)
SELECT pair, count(x) AS n_tasks,
       if(min(rx) < max(rx) AND min(ry) < max(ry), corr(x, y), NULL) AS pearson,
       if(min(rx) < max(rx) AND min(ry) < max(ry), corr(x_rank, y_rank), NULL) AS spearman
FROM pairs
LEFT JOIN ranked USING (pair)
GROUP BY pair
