WITH measures AS (
    SELECT unnest(['assigned_mem', 'cpi', 'mai', 'max_cpu', 'max_mem', 'mean_cpu', 'mean_disk_time', 'total_cache'])
               AS name,
           unnest(range(1, 9)) AS place
),
pairs AS (
    SELECT a.name AS measure_a, b.name AS measure_b, a.place AS i, b.place AS j FROM measures a, measures b WHERE i < j
),
readings AS (
    SELECT [assigned_mem, cpi, mai, max_cpu, max_mem, mean_cpu, mean_disk_time, total_cache] AS v FROM task_usage
),
points AS (SELECT measure_a, measure_b, v[i] AS x, v[j] AS y FROM pairs, readings WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT measure_a, measure_b, count(x) AS n_rows,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs
LEFT JOIN points USING (measure_a, measure_b)
GROUP BY measure_a, measure_b
