WITH new_machine_events AS MATERIALIZED (FROM (${ingest_machine_events}) EXCEPT FROM machine_events),
new_job_events AS MATERIALIZED (FROM (${ingest_job_events}) EXCEPT FROM job_events),
new_task_events AS MATERIALIZED (FROM (${ingest_task_events}) EXCEPT FROM task_events),
new_task_usage AS MATERIALIZED (FROM (${ingest_task_usage}) EXCEPT FROM task_usage),
new_machine_meta AS MATERIALIZED (FROM (${ingest_machine_meta}) EXCEPT FROM machine_meta),
added AS (
    SELECT unnest(['cpu_capacity_histogram', 'capacity_loss']) AS analysis FROM new_machine_events
    UNION ALL SELECT unnest(['scheduling_class_distribution', 'eviction_rate_by_class']) FROM new_job_events
    UNION ALL SELECT unnest(['scheduling_class_distribution', 'eviction_rate_by_class', 'job_locality',
                             'requested_vs_used', 'usage_by_event_count', 'task_interruption_rate'])
              FROM new_task_events
    UNION ALL SELECT unnest(['requested_vs_used', 'usage_by_event_count', 'cpu_memory_correlation']) FROM new_task_usage
    UNION ALL SELECT 'machine_size_density' FROM new_machine_meta
),
extended AS (
    WITH machine_events AS (FROM main.machine_events UNION ALL FROM new_machine_events),
    job_events AS (FROM main.job_events UNION ALL FROM new_job_events),
    task_events AS (FROM main.task_events UNION ALL FROM new_task_events),
    task_usage AS (FROM main.task_usage UNION ALL FROM new_task_usage),
    machine_meta AS (FROM main.machine_meta UNION ALL FROM new_machine_meta)
    ${_headlines}
)
SELECT analysis, (SELECT count(*) FROM added WHERE added.analysis = b.analysis) AS n_added,
       b.n_rows AS n_rows_before, a.n_rows AS n_rows_after, b.headline AS headline_before, a.headline AS headline_after
FROM (${_headlines}) b
JOIN extended a USING (analysis)
