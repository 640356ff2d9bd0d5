-- uses: vaccine_events
SELECT * FROM vaccine_events
