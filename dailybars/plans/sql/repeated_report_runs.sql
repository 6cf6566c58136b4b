SELECT run AS run_stamp, * EXCLUDE (run) FROM run_reports WHERE run LIKE '2022%'
