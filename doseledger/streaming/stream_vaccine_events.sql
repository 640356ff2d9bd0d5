-- uses: identified_events
SELECT * EXCLUDE (copy_no) FROM identified_events WHERE copy_no = 1
