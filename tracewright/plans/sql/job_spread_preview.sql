FROM (${job_spread}) ORDER BY job_id LIMIT 20
