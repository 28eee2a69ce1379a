WITH machine_events AS (${ingest_machine_events}),
job_events AS (${ingest_job_events}),
task_events AS (${ingest_task_events}),
task_usage AS (${ingest_task_usage}),
machine_meta AS (${ingest_machine_meta})
${_headlines}
