SELECT 'capacity_loss' AS analysis, count(*) AS n_rows, sum(pct_lost) AS headline FROM (${capacity_loss})
UNION ALL SELECT 'cpu_capacity_histogram', count(*), sum(n_machines) FROM (${cpu_capacity_histogram})
UNION ALL SELECT 'scheduling_class_distribution', count(*), sum(n_entities) FROM (${scheduling_class_distribution})
UNION ALL SELECT 'eviction_rate_by_class', count(*), sum(probability) FROM (${eviction_rate_by_class})
UNION ALL SELECT 'job_locality', count(*), sum(pct_of_jobs) FROM (${job_locality})
UNION ALL SELECT 'requested_vs_used', count(*), sum(avg_mean_cpu) FROM (${requested_vs_used})
UNION ALL SELECT 'usage_by_event_count', count(*), sum(avg_max_cpu) FROM (${usage_by_event_count})
UNION ALL SELECT 'cpu_memory_correlation', count(*), sum(corr_mean) FROM (${cpu_memory_correlation})
UNION ALL SELECT 'task_interruption_rate', count(*), sum(pct_interrupted) FROM (${task_interruption_rate})
UNION ALL SELECT 'machine_size_density', count(*), sum(n) FROM (${machine_size_density})
