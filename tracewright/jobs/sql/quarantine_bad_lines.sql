SELECT * EXCLUDE (f) FROM (${_judged_lines}) WHERE reason IS NOT NULL
