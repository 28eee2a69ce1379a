WITH found AS (
    SELECT parts.folder, parts.n_shards::INT AS n_shards, parts.shard_no::INT AS shard_no, count(*) AS n_lines,
           sum(strlen(raw_text) + 1)::BIGINT AS n_bytes
    FROM (
        SELECT raw_text, regexp_extract(
            file_path, '(?s)\A(.*)/shard-([0-9]{5})-of-([0-9]{5})\.csv\z', ['folder', 'shard_no', 'n_shards']
        ) AS parts
        FROM shard_lines
    )
    WHERE parts.n_shards <> ''
    GROUP BY ALL
),
expected AS (SELECT DISTINCT folder, n_shards, unnest(range(n_shards))::INT AS shard_no FROM found)
SELECT folder, n_shards, shard_no,
       CASE WHEN n_lines IS NULL THEN 'missing' WHEN shard_no >= n_shards THEN 'unexpected' ELSE 'present' END AS state,
       coalesce(n_lines, 0) AS n_lines, coalesce(n_bytes, 0) AS n_bytes
FROM expected
FULL JOIN found USING (folder, n_shards, shard_no)
