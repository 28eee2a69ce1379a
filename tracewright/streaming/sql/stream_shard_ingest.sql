SELECT file_path, log_name, count(*) - count(reason) AS n_good, count(reason) AS n_bad,
       min(row_time) AS min_time, max(row_time) AS max_time
FROM (
    SELECT *, if(reason IS NULL, try_cast(f[if(log_name = 'machine_meta', 2, 1)] AS BIGINT), NULL) AS row_time
    FROM (${_judged_lines})
)
GROUP BY file_path, log_name
