WITH sizes AS (
    SELECT 'cpu_count' AS measure, cpu_count::DOUBLE AS x FROM machine_meta WHERE cpu_count IS NOT NULL
    UNION ALL
    SELECT 'mem_size', mem_size FROM machine_meta WHERE mem_size IS NOT NULL
),
bins AS (
    SELECT measure, count(*) AS total, min(x) - if(min(x) = max(x), 0.5, 0) AS low,
           max(x) + if(min(x) = max(x), 0.5, 0) AS high, unnest(range(100))::INT AS bin
    FROM sizes
    GROUP BY measure
)
SELECT b.measure, bin, low + bin * (high - low) / 100 AS lo, low + (bin + 1) * (high - low) / 100 AS hi,
       count(x) AS n, count(x) / (total * (high - low) / 100) AS density
FROM bins b
LEFT JOIN sizes s ON s.measure = b.measure AND least(floor((x - low) * 100 / (high - low)), 99) = bin
GROUP BY b.measure, bin, low, high, total
