SELECT * EXCLUDE (run_no) FROM prescription_log
