WITH records AS (
    SELECT machine_id, ts, min(upper(trim(status, ' '))) AS status
    FROM machine_meta
    WHERE trim(status, ' ') <> ''
    GROUP BY machine_id, ts
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY ts)
              - row_number() OVER (PARTITION BY machine_id, status ORDER BY ts) AS series
    FROM records
)
SELECT machine_id, min(ts) AS from_ts, lead(min(ts)) OVER (PARTITION BY machine_id ORDER BY min(ts)) AS to_ts,
       status, count(*) AS n_records
FROM numbered
GROUP BY machine_id, status, series
