WITH windows AS (
    SELECT (job_id, task_index, machine_id) AS series, job_id, task_index, machine_id, start_us, end_us,
           max(mean_cpu) AS cpu, max(assigned_mem) AS mem
    FROM task_usage
    WHERE end_us > start_us
    GROUP BY ALL
),
pieces AS (
    SELECT *, greatest(start_us, slot * 300000000) AS from_us, least(end_us, (slot + 1) * 300000000) AS to_us
    FROM (SELECT *, unnest(generate_series(start_us // 300000000, (end_us - 1) // 300000000)) AS slot FROM windows)
),
stretches AS (
    SELECT *, lead(at_us) OVER (PARTITION BY series, slot ORDER BY at_us) - at_us AS length
    FROM (SELECT DISTINCT series, slot, unnest([from_us, to_us]) AS at_us FROM pieces)
),
coverage AS (
    SELECT series, slot, sum(length)::BIGINT AS covered_us
    FROM stretches s
    SEMI JOIN pieces p ON p.series = s.series AND p.slot = s.slot AND at_us >= from_us AND at_us < to_us
    GROUP BY ALL
),
slots AS (
    SELECT series, job_id, task_index, machine_id, slot,
           sum(cpu * (to_us - from_us)) / sum(to_us - from_us) FILTER (cpu IS NOT NULL) AS cpu,
           sum(mem * (to_us - from_us)) / sum(to_us - from_us) FILTER (mem IS NOT NULL) AS mem
    FROM pieces
    GROUP BY ALL
),
neighbours AS (
    SELECT *, lead(slot) OVER later - slot AS distance,
           lead(cpu) OVER later AS next_cpu, lead(mem) OVER later AS next_mem
    FROM slots
    WINDOW later AS (PARTITION BY series ORDER BY slot)
)
SELECT job_id, task_index, machine_id, slot, covered_us, cpu, mem FROM slots JOIN coverage USING (series, slot)
UNION ALL
SELECT job_id, task_index, machine_id, slot + step, 0,
       cpu + (next_cpu - cpu) * step / distance, mem + (next_mem - mem) * step / distance
FROM (SELECT *, unnest(range(1, distance)) AS step FROM neighbours WHERE distance <= 3)
