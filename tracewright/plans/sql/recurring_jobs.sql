WITH jobs AS (
    SELECT logical_job_name, ts_us
    FROM job_events
    WHERE event_type = 0 AND logical_job_name IS NOT NULL AND ts_us NOT IN (0, 9223372036854775807)
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY ts_us, logical_job_name) = 1
),
gaps AS (SELECT *, ts_us - lag(ts_us) OVER (PARTITION BY logical_job_name ORDER BY ts_us) AS gap_us FROM jobs),
medians AS (
    SELECT logical_job_name, list(gap_us ORDER BY gap_us NULLS LAST)[(count(gap_us) + 1) // 2] AS median_gap_us
    FROM gaps
    GROUP BY logical_job_name
)
SELECT logical_job_name, count(*) AS n_jobs, min(ts_us) AS first_us, max(ts_us) AS last_us, median_gap_us,
       avg((20 * abs(gap_us - median_gap_us) <= median_gap_us)::INT) AS regular_share
FROM gaps
JOIN medians USING (logical_job_name)
GROUP BY logical_job_name, median_gap_us
HAVING count(*) >= 3
