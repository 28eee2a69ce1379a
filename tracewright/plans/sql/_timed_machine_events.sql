SELECT * FROM machine_events WHERE ts_us < 9223372036854775807
