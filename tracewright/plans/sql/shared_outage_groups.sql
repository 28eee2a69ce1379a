WITH RECURSIVE removes AS (
    SELECT DISTINCT machine_id, ts_us // 60000000 AS minute
    FROM (${_timed_machine_events})
    WHERE event_type = 1 AND ts_us > 0
),
links AS (
    SELECT a.machine_id, b.machine_id AS neighbour
    FROM removes a
    JOIN removes b ON a.minute = b.minute AND a.machine_id <> b.machine_id
    GROUP BY ALL
    HAVING count(*) >= 2
),
reachable AS (
    SELECT machine_id, machine_id AS reached FROM links
    UNION
    SELECT r.machine_id, l.neighbour FROM reachable r JOIN links l ON l.machine_id = r.reached
)
SELECT machine_id, min(reached) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links l WHERE l.machine_id = r.machine_id) AS n_links
FROM reachable r
GROUP BY machine_id
