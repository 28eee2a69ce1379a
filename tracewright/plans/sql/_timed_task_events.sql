SELECT * FROM task_events WHERE ts_us < 9223372036854775807
