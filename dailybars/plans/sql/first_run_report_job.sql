SELECT * EXCLUDE (run) FROM run_reports WHERE run = 'first'
