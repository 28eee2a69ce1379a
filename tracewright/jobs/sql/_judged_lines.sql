WITH required (log_name, names) AS (
    VALUES ('machine_events', ['ts_us', 'machine_id', 'event_type']),
           ('job_events', ['ts_us', 'job_id', 'event_type']),
           ('task_events', ['ts_us', 'job_id', 'task_index', 'event_type', 'priority']),
           ('task_usage', ['start_us', 'end_us', 'job_id', 'task_index', 'machine_id']),
           ('machine_meta', ['machine_id', 'ts'])
),
layout AS (
    SELECT log_name, ordinal_position AS place, column_name, data_type, column_name IN names AS is_required
    FROM information_schema.columns
    JOIN required ON log_name = table_name
),
fields AS (
    SELECT *, string_split(raw_text, ',')[place] AS field,
           field = '' OR CASE data_type
               WHEN 'INTEGER' THEN regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS INTEGER) IS NOT NULL
               WHEN 'BIGINT' THEN regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL
               WHEN 'DOUBLE' THEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(try_cast(field AS DOUBLE)) IS TRUE
               ELSE true
           END AS fits
    FROM shard_lines
    LEFT JOIN layout USING (log_name)
    WHERE raw_text <> ''
),
faults AS (
    SELECT file_path, line_no, log_name, raw_text, max(place) AS n_columns,
           arg_min(column_name, place) FILTER (NOT fits) AS bad_column,
           arg_min(column_name, place) FILTER (is_required AND field = '') AS missing_column
    FROM fields
    GROUP BY file_path, line_no, log_name, raw_text
)
SELECT file_path, line_no, log_name, raw_text, [nullif(field, '') FOR field IN string_split(raw_text, ',')] AS f,
       len(f)::INT AS n_fields,
       CASE WHEN n_columns IS NULL THEN 'unknown_log'
            WHEN n_columns <> n_fields THEN 'field_count'
            WHEN bad_column IS NOT NULL THEN 'bad_number'
            WHEN missing_column IS NOT NULL THEN 'missing_required' END AS reason,
       if(n_columns = n_fields, coalesce(bad_column, missing_column), NULL) AS column_name
FROM faults
