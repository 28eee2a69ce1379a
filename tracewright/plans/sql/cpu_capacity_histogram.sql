WITH events AS (FROM machine_events),
machines AS (${_first_capacity}),
bands (bin, lo, hi) AS (
    VALUES (0, 0.0e0, 0.2e0), (1, 0.2e0, 0.4e0), (2, 0.4e0, 0.6e0), (3, 0.6e0, 0.8e0), (4, 0.8e0, 1.0e0)
)
SELECT bin, lo, hi,
       (SELECT count(*) FROM machines WHERE capacity >= lo AND (capacity < hi OR bin = 4 AND capacity = hi))
           AS n_machines,
       (SELECT count(*) FROM machines) AS total_machines
FROM bands
