SELECT pair, floor(100 * x + 1e-9)::BIGINT AS x_cell, floor(100 * y + 1e-9)::BIGINT AS y_cell, count(*) AS n_tasks,
       count(*) / sum(count(*)) OVER (PARTITION BY pair) AS share
FROM (${_cpu_memory_points})
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY pair, x_cell, y_cell
