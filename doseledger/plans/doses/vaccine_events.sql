-- uses: identified_events
SELECT * EXCLUDE (observation_id, recorded_at, copy_no) FROM identified_events
